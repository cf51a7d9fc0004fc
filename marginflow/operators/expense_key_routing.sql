-- Deduplicated expense rows routed to the order key they join on.
WITH dedup AS (
    SELECT file, row_no, regexp_replace(doc_no, '^\s+|\s+$', '', 'g') AS doc_no, recorded_date, fee_name, source, reference, coalesce(try_cast(regexp_replace(amount_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS amount
    FROM expense_rows WHERE regexp_replace(doc_no, '^\s+|\s+$', '', 'g') <> ''
    QUALIFY row_number() OVER (PARTITION BY recorded_date, regexp_replace(doc_no, '^\s+|\s+$', '', 'g'), fee_name, coalesce(try_cast(regexp_replace(amount_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ORDER BY file, row_no) = 1),
  routed0 AS (
    SELECT file, row_no,
      CASE WHEN source IN ('shopee', 'tiktokshop', 'lazada') THEN 'name'
           WHEN source IN ('facebook', 'instagram', 'zalo', 'zalo-oa', 'admin', 'pos', 'other', 'web') THEN 'order_number' END AS join_field,
      CASE WHEN source IN ('shopee', 'tiktokshop', 'lazada') THEN doc_no
           WHEN source IN ('facebook', 'instagram', 'zalo', 'zalo-oa', 'admin', 'pos', 'other', 'web')
             THEN nullif(regexp_extract(regexp_replace(reference, '^\s+|\s+$', '', 'g'), '(\d+)$', 1), '') END AS join_key,
      coalesce(nullif(regexp_replace(fee_name, '^\s+|\s+$', '', 'g'), ''), 'Khác') AS fee_name, source, amount
    FROM dedup),
  routed AS (SELECT * FROM routed0 WHERE join_key IS NOT NULL)
SELECT file, row_no, join_field, join_key, fee_name, source, amount FROM routed
