-- Uses: variant_sku_dim, effective_cost
-- SKUs sold without a usable unit cost, with the first reason that applies.
, lines AS (SELECT id, l.variant_id AS variant_id, coalesce(l.quantity, 0) AS quantity, coalesce(try_cast(regexp_replace(l.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), 0) * coalesce(l.quantity, 0) AS revenue
    FROM (SELECT id, unnest(line_items) AS l FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1))),
  found AS (SELECT l.*, coalesce(v.sku, '') AS sku, v.sku IS NOT NULL AS known, c.unit_cost,
      (SELECT min(e.sku) FROM effective_cost e WHERE e.unit_cost <> 0 AND lower(regexp_replace(e.sku, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(v.sku, '^\s+|\s+$', '', 'g'))) AS other
    FROM lines l LEFT JOIN variant_sku_dim v USING (variant_id) LEFT JOIN effective_cost c ON c.sku = v.sku),
  judged AS (SELECT *, CASE WHEN NOT known THEN 'unknown_variant' WHEN regexp_replace(sku, '^\s+|\s+$', '', 'g') = '' THEN 'blank_sku' WHEN unit_cost = 0 THEN 'zero_cost'
      WHEN other IS NOT NULL THEN 'spelling' ELSE 'not_listed' END AS reason FROM found WHERE coalesce(unit_cost, 0) = 0)
SELECT reason, sku, count(DISTINCT id) AS orders, sum(quantity) AS quantity, CAST(sum(revenue) AS DOUBLE) AS revenue,
  max(CASE WHEN reason = 'spelling' THEN other END) AS cost_sku
FROM judged GROUP BY reason, sku
