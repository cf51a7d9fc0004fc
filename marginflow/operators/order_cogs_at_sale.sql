-- Uses: order_cogs, order_business_date, variant_sku_dim, bundle_bom, effective_cost
-- Cost of goods at the unit costs of the day of sale, beside today's.
, listed AS (SELECT regexp_replace(sku, '^\s+|\s+$', '', 'g') AS sku, file_mtime, file, CAST(file_mtime + INTERVAL 7 HOUR AS DATE) AS since,
      coalesce(try_cast(regexp_replace(cost_text, '[^0-9.\-]', '', 'g') AS DECIMAL(18,2)), 0) AS cost
    FROM cost_sheet_rows WHERE regexp_replace(sku, '^\s+|\s+$', '', 'g') <> '' QUALIFY row_number() OVER (PARTITION BY regexp_replace(sku, '^\s+|\s+$', '', 'g'), file_mtime, file ORDER BY row_no DESC) = 1),
  sold AS (SELECT o.id, o.l.quantity AS quantity, d.date, v.sku FROM (SELECT id, unnest(line_items) AS l FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)) o
    JOIN order_business_date d USING (id) JOIN variant_sku_dim v ON v.variant_id = o.l.variant_id),
  days AS (SELECT DISTINCT date FROM sold),
  costed AS (SELECT d.date, l.sku, l.cost FROM days d JOIN listed l ON true
    QUALIFY row_number() OVER (PARTITION BY d.date, l.sku ORDER BY d.date IS NULL OR l.since <= d.date DESC,
      CASE WHEN d.date IS NULL OR l.since <= d.date THEN -epoch_us(l.file_mtime) ELSE epoch_us(l.file_mtime) END,
      CASE WHEN d.date IS NULL OR l.since <= d.date THEN l.file END DESC, l.file) = 1),
  bundles AS (SELECT d.date, b.bundle_sku AS sku, sum(coalesce(t.cost, 0) * b.qty) AS cost FROM days d JOIN bundle_bom b ON true
    LEFT JOIN costed t ON t.sku = b.component_sku AND t.date IS NOT DISTINCT FROM d.date GROUP BY ALL),
  total AS (SELECT s.id, sum(s.quantity * coalesce(CASE WHEN e.origin = 'override' THEN e.unit_cost END, b.cost, t.cost, 0)) AS cost FROM sold s
    LEFT JOIN effective_cost e ON e.sku = s.sku LEFT JOIN bundles b ON b.sku = s.sku AND b.date IS NOT DISTINCT FROM s.date
    LEFT JOIN costed t ON t.sku = s.sku AND t.date IS NOT DISTINCT FROM s.date GROUP BY s.id)
SELECT c.id, d.date, coalesce(t.cost, 0) AS cogs_at_sale, c.cogs AS cogs_now FROM order_cogs c JOIN order_business_date d USING (id) LEFT JOIN total t USING (id)
