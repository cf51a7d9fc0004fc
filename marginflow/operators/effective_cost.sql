-- Final unit cost per SKU: override, else bundle rollup, else listed.
WITH rows AS (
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
  listed AS (SELECT regexp_replace(sku, '^\s+|\s+$', '', 'g') AS sku,
    coalesce(try_cast(regexp_replace(cost_text, '[^0-9.\-]', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS unit_cost
  FROM cost_sheet_rows WHERE regexp_replace(sku, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(sku, '^\s+|\s+$', '', 'g') ORDER BY file_mtime DESC, file DESC, row_no DESC) = 1),
  rollup AS (SELECT b.bundle_sku, CAST(sum(coalesce(l.unit_cost, 0) * b.qty) AS DECIMAL(18,4)) AS unit_cost
    FROM bom b LEFT JOIN listed l ON l.sku = b.component_sku GROUP BY b.bundle_sku),
  overrides AS (SELECT regexp_replace(sku, '^\s+|\s+$', '', 'g') AS sku, coalesce(try_cast(regexp_replace(gia_von, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)), CAST(0 AS DECIMAL(18,4))) AS unit_cost
    FROM cost_overrides WHERE regexp_replace(sku, '^\s+|\s+$', '', 'g') <> ''
    QUALIFY row_number() OVER (PARTITION BY regexp_replace(sku, '^\s+|\s+$', '', 'g') ORDER BY row_no DESC) = 1),
  cands AS (
    SELECT sku, unit_cost, 'override' AS origin, 3 AS prio FROM overrides
    UNION ALL SELECT bundle_sku, unit_cost, 'bundle', 2 FROM rollup
    UNION ALL SELECT sku, CAST(unit_cost AS DECIMAL(18,4)), 'listed', 1 FROM listed),
  effective AS (SELECT sku, CAST(unit_cost AS DECIMAL(18,4)) AS unit_cost, origin FROM cands
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY prio DESC) = 1)
SELECT sku, unit_cost, origin FROM effective
