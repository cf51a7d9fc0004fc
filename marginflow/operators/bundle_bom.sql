-- Bill of materials per bundle from sheets naming the bundle on one row.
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
    FROM newest GROUP BY bundle_sku, component_sku)
SELECT bundle_sku, component_sku, bundle_name, qty FROM bom
