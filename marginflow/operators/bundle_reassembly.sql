-- Per order, component lines regrouped into the bundles customers bought, largest bundles first.
WITH RECURSIVE rows AS (
    SELECT file, file_mtime, row_no, nullif(regexp_replace(alias, '^\s+|\s+$', '', 'g'), '') AS alias, nullif(regexp_replace(bundle_sku, '^\s+|\s+$', '', 'g'), '') AS bundle_sku, nullif(regexp_replace(bundle_name, '^\s+|\s+$', '', 'g'), '') AS bundle_name,
      nullif(regexp_replace(component_sku, '^\s+|\s+$', '', 'g'), '') AS component_sku,
      coalesce(try_cast(regexp_replace(qty_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)), CAST(0 AS DECIMAL(18,4))) AS qty
    FROM combo_sheet_rows),
  filled AS (
    SELECT file, file_mtime, row_no, component_sku, qty,
      coalesce(last_value(bundle_sku IGNORE NULLS) OVER (PARTITION BY file, alias ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               first_value(bundle_sku IGNORE NULLS) OVER (PARTITION BY file, alias ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS bundle_sku,
      coalesce(last_value(bundle_name IGNORE NULLS) OVER (PARTITION BY file, alias ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               first_value(bundle_name IGNORE NULLS) OVER (PARTITION BY file, alias ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS bundle_name
    FROM rows),
  kept AS (SELECT * FROM filled WHERE bundle_sku IS NOT NULL AND component_sku IS NOT NULL),
  newest AS (SELECT * FROM kept QUALIFY dense_rank() OVER (PARTITION BY bundle_sku ORDER BY file_mtime DESC, file DESC) = 1),
  bom AS (SELECT bundle_sku, component_sku, max(bundle_name) AS bundle_name, CAST(sum(qty) AS DECIMAL(18,4)) AS qty
    FROM newest GROUP BY bundle_sku, component_sku),
  variants AS (SELECT v.id AS variant_id, coalesce(v.sku, '') AS sku FROM (
    SELECT seq, unnest(variants) AS v, generate_subscripts(variants, 1) AS pos FROM catalog_products)
  WHERE v.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY seq DESC, pos DESC) = 1),
  latest AS (SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
  lines AS (SELECT id, unnest(line_items) AS li FROM latest),
  skus AS (SELECT l.id, coalesce(v.sku, '') AS sku, sum(CAST(coalesce(l.li.quantity, 0) AS DOUBLE)) AS quantity,
      sum(CAST(coalesce(try_cast(regexp_replace(l.li.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.li.quantity, 0) AS DOUBLE)) AS revenue
    FROM lines l LEFT JOIN variants v ON v.variant_id = l.li.variant_id GROUP BY ALL),
  stats AS (SELECT bundle_sku, count(*) AS nc, min(qty) AS minq FROM bom GROUP BY ALL),
  usable AS (SELECT b.bundle_sku, b.component_sku, CAST(b.qty AS DOUBLE) AS qty, s.nc FROM bom b JOIN stats s USING (bundle_sku) WHERE s.minq > 0),
  cands AS (SELECT s.id, u.bundle_sku, u.nc, list({'key': u.component_sku, 'value': u.qty}) AS comps
    FROM skus s JOIN usable u ON u.component_sku = s.sku AND s.quantity >= u.qty
    GROUP BY s.id, u.bundle_sku, u.nc HAVING count(*) = u.nc),
  ranked AS (SELECT id, bundle_sku, map_from_entries(comps) AS need,
      row_number() OVER (PARTITION BY id ORDER BY nc DESC, bundle_sku) AS step FROM cands),
  start AS (SELECT id, map_from_entries(list({'key': sku, 'value': quantity})) AS avail FROM skus
    WHERE id IN (SELECT id FROM ranked) GROUP BY id),
  fold(id, step, avail, formed) AS (
    SELECT id, CAST(0 AS BIGINT), avail, CAST([] AS STRUCT(bundle_sku VARCHAR, n DOUBLE)[]) FROM start
    UNION ALL
    SELECT f.id, f.step + 1,
      CASE WHEN x.n >= 1 THEN map_from_entries(list_transform(map_entries(f.avail),
          lambda e: {'key': e.key, 'value': e.value - x.n * coalesce(map_extract_value(x.need, e.key), 0)}))
        ELSE f.avail END,
      CASE WHEN x.n >= 1 THEN list_append(f.formed, {'bundle_sku': x.bundle_sku, 'n': x.n}) ELSE f.formed END
    FROM fold f JOIN (
      SELECT r.id, r.step, r.bundle_sku, r.need FROM ranked r) r2 ON r2.id = f.id AND r2.step = f.step + 1
    CROSS JOIN LATERAL (SELECT r2.bundle_sku AS bundle_sku, r2.need AS need,
      list_min(list_transform(map_entries(r2.need), lambda c: floor(map_extract_value(f.avail, c.key) / c.value))) AS n) x),
  final AS (SELECT id, formed FROM fold QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC) = 1),
  formed AS (SELECT id, f.bundle_sku, f.n FROM (SELECT id, unnest(formed) AS f FROM final)),
  usage AS (SELECT fo.id, fo.bundle_sku, u.component_sku AS sku, fo.n * u.qty AS used
    FROM formed fo JOIN usable u ON u.bundle_sku = fo.bundle_sku),
  priced AS (SELECT us.*, s.revenue * us.used / s.quantity AS moved FROM usage us JOIN skus s ON s.id = us.id AND s.sku = us.sku),
  consumed AS (SELECT id, sku, sum(used) AS used, sum(moved) AS moved FROM priced GROUP BY ALL),
  bundles AS (SELECT fo.id, fo.bundle_sku AS sku, true AS is_bundle, fo.n AS quantity, p.rev AS revenue
    FROM formed fo JOIN (SELECT id, bundle_sku, sum(moved) AS rev FROM priced GROUP BY ALL) p
      ON p.id = fo.id AND p.bundle_sku = fo.bundle_sku),
  leftover AS (SELECT s.id, s.sku, false AS is_bundle, s.quantity - coalesce(c.used, 0) AS quantity,
      s.revenue - coalesce(c.moved, 0) AS revenue
    FROM skus s LEFT JOIN consumed c ON c.id = s.id AND c.sku = s.sku
    WHERE s.quantity - coalesce(c.used, 0) > 1e-9)
SELECT id, sku, bool_or(is_bundle) AS is_bundle, CAST(sum(quantity) AS DECIMAL(18,4)) AS quantity, sum(revenue) AS revenue
FROM (SELECT * FROM bundles UNION ALL SELECT * FROM leftover) GROUP BY id, sku
