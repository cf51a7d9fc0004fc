-- Listed unit cost per SKU, newest export and last row winning.
SELECT regexp_replace(sku, '^\s+|\s+$', '', 'g') AS sku,
    coalesce(try_cast(regexp_replace(cost_text, '[^0-9.\-]', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS unit_cost
  FROM cost_sheet_rows WHERE regexp_replace(sku, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(sku, '^\s+|\s+$', '', 'g') ORDER BY file_mtime DESC, file DESC, row_no DESC) = 1
