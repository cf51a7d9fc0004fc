-- Fees of each latest order through both branches and its fee-backed revenue.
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
  routed AS (SELECT * FROM routed0 WHERE join_key IS NOT NULL),
  totals AS (SELECT join_field, join_key, first(source ORDER BY file, row_no) AS channel,
    CAST(sum(amount) AS DECIMAL(18,2)) AS total_fee FROM routed GROUP BY join_field, join_key),
  latest AS (SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
  o AS (SELECT id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name_key, CAST(order_number AS VARCHAR) AS number_key,
      coalesce(try_cast(regexp_replace(total_line_items_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS item_revenue, coalesce(try_cast(regexp_replace(total_discounts, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS discount,
      CAST(coalesce(try_cast(regexp_replace(total_line_items_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) - coalesce(try_cast(regexp_replace(total_discounts, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) - coalesce(list_sum(list_transform(coalesce(refunds, []), lambda r: coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0))), 0) AS DECIMAL(18,2)) AS net_revenue
    FROM latest),
  f AS (SELECT o.*, n.total_fee AS name_fee, m.total_fee AS number_fee,
      (n.join_key IS NOT NULL OR m.join_key IS NOT NULL) AS has_fee_data
    FROM o LEFT JOIN (SELECT * FROM totals WHERE join_field = 'name') n ON n.join_key = o.name_key
           LEFT JOIN (SELECT * FROM totals WHERE join_field = 'order_number') m ON m.join_key = o.number_key)
SELECT id, name_fee, number_fee, CAST(coalesce(name_fee, 0) + coalesce(number_fee, 0) AS DECIMAL(18,2)) AS total_fee, has_fee_data,
  CAST(CASE WHEN has_fee_data THEN net_revenue ELSE 0 END AS DECIMAL(18,2)) AS revenue_recorded,
  CAST(CASE WHEN has_fee_data THEN item_revenue - discount ELSE 0 END AS DECIMAL(18,2)) AS revenue_recorded_before_refunds
FROM f
