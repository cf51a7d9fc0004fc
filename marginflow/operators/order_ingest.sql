-- Typed view of every landed order row, unreadable fields listed.
SELECT id, fetched_at, (CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) AS created_at, (CASE WHEN regexp_matches(substr(cancelled_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(cancelled_on, 1, 19) AS TIMESTAMP) END) AS cancelled_at,
  coalesce(try_cast(regexp_replace(total_line_items_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS item_revenue, coalesce(try_cast(regexp_replace(total_discounts, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS discount,
  CAST(coalesce(len(line_items), 0) AS BIGINT) AS lines, CAST(coalesce(len(refunds), 0) AS BIGINT) AS refunds,
  list_filter([CASE WHEN created_on IS NOT NULL AND regexp_replace(created_on, '^\s+|\s+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) IS NULL THEN 'created_on' END, CASE WHEN cancelled_on IS NOT NULL AND regexp_replace(cancelled_on, '^\s+|\s+$', '', 'g') <> '' AND (CASE WHEN regexp_matches(substr(cancelled_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(cancelled_on, 1, 19) AS TIMESTAMP) END) IS NULL THEN 'cancelled_on' END,
    CASE WHEN total_line_items_price IS NOT NULL AND regexp_replace(total_line_items_price, '^\s+|\s+$', '', 'g') <> '' AND try_cast(regexp_replace(total_line_items_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) IS NULL THEN 'total_line_items_price' END, CASE WHEN total_discounts IS NOT NULL AND regexp_replace(total_discounts, '^\s+|\s+$', '', 'g') <> '' AND try_cast(regexp_replace(total_discounts, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) IS NULL THEN 'total_discounts' END],
    lambda x: x IS NOT NULL) AS unreadable
FROM shop_orders
