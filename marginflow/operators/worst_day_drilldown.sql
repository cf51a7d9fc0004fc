-- Orders behind the three control days with the largest net revenue error, 150 per day.
WITH latest AS (SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
  o AS (SELECT id, coalesce(CAST((CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) + INTERVAL 7 HOUR AS DATE), (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END)) AS date, coalesce(try_cast(regexp_replace(total_line_items_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) - coalesce(try_cast(regexp_replace(total_discounts, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS sales, refunds FROM latest),
  ev AS (SELECT date, unnest(refunds) AS r FROM o),
  parts AS (SELECT date, sales, 0 AS refunds FROM o
    UNION ALL SELECT coalesce(CAST(coalesce((CASE WHEN regexp_matches(substr(r.processed_at, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(r.processed_at, 1, 19) AS TIMESTAMP) END), (CASE WHEN regexp_matches(substr(r.created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(r.created_on, 1, 19) AS TIMESTAMP) END)) + INTERVAL 7 HOUR AS DATE), date), 0, coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0) FROM ev),
  d AS (SELECT date, sum(sales) AS sales, sum(refunds) AS refunds FROM parts GROUP BY date),
  net AS (SELECT c.date, CAST(coalesce(d.sales, 0) AS DECIMAL(18,2)) AS sales, CAST(coalesce(d.refunds, 0) AS DECIMAL(18,2)) AS refunds,
      CAST(coalesce(d.sales, 0) - coalesce(d.refunds, 0) AS DECIMAL(18,2)) AS net, c.net_revenue AS control_net,
      CAST(coalesce(d.sales, 0) - (c.item_revenue - c.discount) AS DECIMAL(18,2)) AS sales_error,
      CAST(c.refund_value - coalesce(d.refunds, 0) AS DECIMAL(18,2)) AS refund_error,
      CAST(coalesce(d.sales, 0) - coalesce(d.refunds, 0) - c.net_revenue AS DECIMAL(18,2)) AS error
    FROM control_totals c LEFT JOIN d ON d.date = c.date),
  worst AS (SELECT date FROM net ORDER BY abs(error) DESC, date DESC LIMIT 3),
  rows AS (SELECT coalesce(CAST((CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) + INTERVAL 7 HOUR AS DATE), (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END)) AS date, id, name, created_on, coalesce(try_cast(regexp_replace(total_line_items_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS item_revenue,
      coalesce(try_cast(regexp_replace(total_discounts, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS discount, CAST(coalesce(list_sum(list_transform(coalesce(refunds, []), lambda r: coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0))), 0) AS DECIMAL(18,2)) AS refund_value,
      CAST(coalesce(try_cast(regexp_replace(total_line_items_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) - coalesce(try_cast(regexp_replace(total_discounts, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) - coalesce(list_sum(list_transform(coalesce(refunds, []), lambda r: coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0))), 0) AS DECIMAL(18,2)) AS net_revenue,
      CAST(len(list_filter(coalesce(refunds, []), lambda r: coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0) <> 0)) AS BIGINT) AS refund_count
    FROM latest)
SELECT * FROM rows WHERE date IN (SELECT date FROM worst)
QUALIFY row_number() OVER (PARTITION BY date ORDER BY id) <= 150
