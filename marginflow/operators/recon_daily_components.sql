-- Daily order and revenue components beside the control under the old rule and the best-scoring rule.
WITH latest AS (SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
  o AS (SELECT *, coalesce(CAST((CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) AS DATE), (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END)) AS d_utc, coalesce(CAST((CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) + INTERVAL 7 HOUR AS DATE), (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END)) AS d_local FROM latest),
  kept AS (SELECT 'keep_all/utc' AS hypothesis, d_utc AS date FROM o WHERE true UNION ALL SELECT 'keep_all/local' AS hypothesis, d_local AS date FROM o WHERE true UNION ALL SELECT 'drop_status/utc' AS hypothesis, d_utc AS date FROM o WHERE NOT coalesce(status = 'cancelled', false) UNION ALL SELECT 'drop_status/local' AS hypothesis, d_local AS date FROM o WHERE NOT coalesce(status = 'cancelled', false) UNION ALL SELECT 'drop_cancelled_on/utc' AS hypothesis, d_utc AS date FROM o WHERE NOT coalesce(regexp_replace(cancelled_on, '^\s+|\s+$', '', 'g') <> '', false) UNION ALL SELECT 'drop_cancelled_on/local' AS hypothesis, d_local AS date FROM o WHERE NOT coalesce(regexp_replace(cancelled_on, '^\s+|\s+$', '', 'g') <> '', false) UNION ALL SELECT 'drop_either/utc' AS hypothesis, d_utc AS date FROM o WHERE NOT (coalesce(status = 'cancelled', false) OR coalesce(regexp_replace(cancelled_on, '^\s+|\s+$', '', 'g') <> '', false)) UNION ALL SELECT 'drop_either/local' AS hypothesis, d_local AS date FROM o WHERE NOT (coalesce(status = 'cancelled', false) OR coalesce(regexp_replace(cancelled_on, '^\s+|\s+$', '', 'g') <> '', false)) UNION ALL SELECT 'drop_voided/utc' AS hypothesis, d_utc AS date FROM o WHERE NOT coalesce(financial_status = 'voided', false) UNION ALL SELECT 'drop_voided/local' AS hypothesis, d_local AS date FROM o WHERE NOT coalesce(financial_status = 'voided', false)),
  computed AS (SELECT hypothesis, date, count(*) AS value FROM kept GROUP BY ALL),
  h AS (SELECT * FROM (VALUES (0, 'keep_all/utc'), (1, 'keep_all/local'), (2, 'drop_status/utc'), (3, 'drop_status/local'), (4, 'drop_cancelled_on/utc'), (5, 'drop_cancelled_on/local'), (6, 'drop_either/utc'), (7, 'drop_either/local'), (8, 'drop_voided/utc'), (9, 'drop_voided/local')) t(ord, hypothesis)),
  grid AS (SELECT c.date, CAST(c.orders AS DOUBLE) AS control, h.ord, h.hypothesis FROM control_totals c, h),
  j AS (SELECT g.*, coalesce(CAST(x.value AS DOUBLE), 0.0) AS value FROM grid g LEFT JOIN computed x
    ON x.hypothesis = g.hypothesis AND x.date = g.date),
  s AS (SELECT ord, hypothesis, sum(value) AS total, sum(value) - sum(control) AS diff, sum(abs(value - control)) AS abs_diff,
      CAST(count(*) FILTER (WHERE value = control) AS BIGINT) AS days_exact FROM j GROUP BY ord, hypothesis),
  scored AS (SELECT *, row_number() OVER (ORDER BY abs_diff, ord) = 1 AS best FROM s),
  runs AS (SELECT 'old' AS run, 'drop_either/utc' AS hypothesis UNION ALL SELECT 'best', hypothesis FROM scored WHERE best),
  vals AS (SELECT *, coalesce(try_cast(regexp_replace(total_line_items_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS item_revenue, coalesce(try_cast(regexp_replace(total_discounts, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS discount,
      CAST(coalesce(list_sum(list_transform(coalesce(refunds, []), lambda r: coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0))), 0) AS DECIMAL(18,2)) AS refund_value, CAST(coalesce(list_sum(list_transform(coalesce(shipping_lines, []), lambda s: coalesce(try_cast(regexp_replace(s.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))))), 0) AS DECIMAL(18,2)) AS shipping_fee FROM o),
  kept2 AS (SELECT 'keep_all/utc' AS hypothesis, d_utc AS date, item_revenue, discount, refund_value, shipping_fee FROM vals WHERE true UNION ALL SELECT 'keep_all/local' AS hypothesis, d_local AS date, item_revenue, discount, refund_value, shipping_fee FROM vals WHERE true UNION ALL SELECT 'drop_status/utc' AS hypothesis, d_utc AS date, item_revenue, discount, refund_value, shipping_fee FROM vals WHERE NOT coalesce(status = 'cancelled', false) UNION ALL SELECT 'drop_status/local' AS hypothesis, d_local AS date, item_revenue, discount, refund_value, shipping_fee FROM vals WHERE NOT coalesce(status = 'cancelled', false) UNION ALL SELECT 'drop_cancelled_on/utc' AS hypothesis, d_utc AS date, item_revenue, discount, refund_value, shipping_fee FROM vals WHERE NOT coalesce(regexp_replace(cancelled_on, '^\s+|\s+$', '', 'g') <> '', false) UNION ALL SELECT 'drop_cancelled_on/local' AS hypothesis, d_local AS date, item_revenue, discount, refund_value, shipping_fee FROM vals WHERE NOT coalesce(regexp_replace(cancelled_on, '^\s+|\s+$', '', 'g') <> '', false) UNION ALL SELECT 'drop_either/utc' AS hypothesis, d_utc AS date, item_revenue, discount, refund_value, shipping_fee FROM vals WHERE NOT (coalesce(status = 'cancelled', false) OR coalesce(regexp_replace(cancelled_on, '^\s+|\s+$', '', 'g') <> '', false)) UNION ALL SELECT 'drop_either/local' AS hypothesis, d_local AS date, item_revenue, discount, refund_value, shipping_fee FROM vals WHERE NOT (coalesce(status = 'cancelled', false) OR coalesce(regexp_replace(cancelled_on, '^\s+|\s+$', '', 'g') <> '', false)) UNION ALL SELECT 'drop_voided/utc' AS hypothesis, d_utc AS date, item_revenue, discount, refund_value, shipping_fee FROM vals WHERE NOT coalesce(financial_status = 'voided', false) UNION ALL SELECT 'drop_voided/local' AS hypothesis, d_local AS date, item_revenue, discount, refund_value, shipping_fee FROM vals WHERE NOT coalesce(financial_status = 'voided', false)),
  comp AS (SELECT r.run, k.date, count(*) AS orders, sum(item_revenue) AS item_revenue, sum(discount) AS discount,
      sum(refund_value) AS refund_value, sum(item_revenue - discount - refund_value) AS net_revenue, sum(shipping_fee) AS shipping_fee
    FROM kept2 k JOIN runs r ON r.hypothesis = k.hypothesis GROUP BY ALL),
  longc AS (SELECT run, date, 'orders' AS metric, CAST(orders AS DOUBLE) AS computed FROM comp UNION ALL SELECT run, date, 'item_revenue' AS metric, CAST(item_revenue AS DOUBLE) AS computed FROM comp UNION ALL SELECT run, date, 'discount' AS metric, CAST(discount AS DOUBLE) AS computed FROM comp UNION ALL SELECT run, date, 'refund_value' AS metric, CAST(refund_value AS DOUBLE) AS computed FROM comp UNION ALL SELECT run, date, 'net_revenue' AS metric, CAST(net_revenue AS DOUBLE) AS computed FROM comp UNION ALL SELECT run, date, 'shipping_fee' AS metric, CAST(shipping_fee AS DOUBLE) AS computed FROM comp),
  cgrid AS (SELECT 'old' AS run, date, 'orders' AS metric, CAST(orders AS DOUBLE) AS control FROM control_totals UNION ALL SELECT 'old' AS run, date, 'item_revenue' AS metric, CAST(item_revenue AS DOUBLE) AS control FROM control_totals UNION ALL SELECT 'old' AS run, date, 'discount' AS metric, CAST(discount AS DOUBLE) AS control FROM control_totals UNION ALL SELECT 'old' AS run, date, 'refund_value' AS metric, CAST(refund_value AS DOUBLE) AS control FROM control_totals UNION ALL SELECT 'old' AS run, date, 'net_revenue' AS metric, CAST(net_revenue AS DOUBLE) AS control FROM control_totals UNION ALL SELECT 'old' AS run, date, 'shipping_fee' AS metric, CAST(shipping_fee AS DOUBLE) AS control FROM control_totals UNION ALL SELECT 'best' AS run, date, 'orders' AS metric, CAST(orders AS DOUBLE) AS control FROM control_totals UNION ALL SELECT 'best' AS run, date, 'item_revenue' AS metric, CAST(item_revenue AS DOUBLE) AS control FROM control_totals UNION ALL SELECT 'best' AS run, date, 'discount' AS metric, CAST(discount AS DOUBLE) AS control FROM control_totals UNION ALL SELECT 'best' AS run, date, 'refund_value' AS metric, CAST(refund_value AS DOUBLE) AS control FROM control_totals UNION ALL SELECT 'best' AS run, date, 'net_revenue' AS metric, CAST(net_revenue AS DOUBLE) AS control FROM control_totals UNION ALL SELECT 'best' AS run, date, 'shipping_fee' AS metric, CAST(shipping_fee AS DOUBLE) AS control FROM control_totals)
SELECT g.run, g.date, g.metric, coalesce(l.computed, 0.0) AS computed, g.control, coalesce(l.computed, 0.0) - g.control AS diff
FROM cgrid g LEFT JOIN longc l ON l.run = g.run AND l.date = g.date AND l.metric = g.metric
