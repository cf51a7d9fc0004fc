-- Uses: variant_sku_dim, bundle_bom
-- Pairs of SKUs bought together that no bundle holds, with their lift.
, bought AS (SELECT DISTINCT o.id, v.sku FROM (SELECT id, unnest(line_items) AS l FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)) o JOIN variant_sku_dim v ON v.variant_id = o.l.variant_id
    WHERE o.l.quantity > 0 AND regexp_replace(v.sku, '^\s+|\s+$', '', 'g') <> ''),
  single AS (SELECT sku, count(*) AS n FROM bought GROUP BY sku)
SELECT p.*, a.n AS orders_a, b.n AS orders_b, p.orders_both * (SELECT count(DISTINCT id) FROM bought) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS orders_both FROM bought x JOIN bought y ON x.id = y.id AND x.sku < y.sku GROUP BY x.sku, y.sku) p
  JOIN single a ON a.sku = sku_a JOIN single b ON b.sku = sku_b
WHERE NOT EXISTS (SELECT 1 FROM bundle_bom m JOIN bundle_bom n USING (bundle_sku) WHERE m.component_sku = sku_a AND n.component_sku = sku_b)
