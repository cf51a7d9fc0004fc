-- One expense row per recorded date, document, raw fee name and amount.
WITH dedup AS (
    SELECT file, row_no, regexp_replace(doc_no, '^\s+|\s+$', '', 'g') AS doc_no, recorded_date, fee_name, source, reference, coalesce(try_cast(regexp_replace(amount_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS amount
    FROM expense_rows WHERE regexp_replace(doc_no, '^\s+|\s+$', '', 'g') <> ''
    QUALIFY row_number() OVER (PARTITION BY recorded_date, regexp_replace(doc_no, '^\s+|\s+$', '', 'g'), fee_name, coalesce(try_cast(regexp_replace(amount_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ORDER BY file, row_no) = 1)
SELECT * FROM dedup
