-- Refunds booked on the order's local date against their own date (no fallback).
WITH latest AS (SELECT id, created_on, refunds FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
  ev AS (SELECT coalesce(CAST((CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) + INTERVAL 7 HOUR AS DATE), (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END)) AS order_date, unnest(refunds) AS r FROM latest),
  v AS (SELECT order_date, CAST(coalesce((CASE WHEN regexp_matches(substr(r.processed_at, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(r.processed_at, 1, 19) AS TIMESTAMP) END), (CASE WHEN regexp_matches(substr(r.created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(r.created_on, 1, 19) AS TIMESTAMP) END)) + INTERVAL 7 HOUR AS DATE) AS refund_date, coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0) AS amount FROM ev WHERE coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0) <> 0),
  computed AS (SELECT 'order_date' AS hypothesis, order_date AS date, sum(amount) AS value FROM v WHERE order_date IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'refund_date', refund_date, sum(amount) FROM v WHERE refund_date IS NOT NULL GROUP BY ALL),
  h AS (SELECT * FROM (VALUES (0, 'order_date'), (1, 'refund_date')) t(ord, hypothesis)),
  grid AS (SELECT c.date, CAST(c.refund_value AS DOUBLE) AS control, h.ord, h.hypothesis FROM control_totals c, h),
  j AS (SELECT g.*, coalesce(CAST(x.value AS DOUBLE), 0.0) AS value FROM grid g LEFT JOIN computed x
    ON x.hypothesis = g.hypothesis AND x.date = g.date),
  s AS (SELECT ord, hypothesis, sum(value) AS total, sum(value) - sum(control) AS diff, sum(abs(value - control)) AS abs_diff,
      CAST(count(*) FILTER (WHERE value = control) AS BIGINT) AS days_exact FROM j GROUP BY ord, hypothesis),
  scored AS (SELECT *, row_number() OVER (ORDER BY abs_diff, ord) = 1 AS best FROM s)
SELECT hypothesis AS rule, total, diff, abs_diff, days_exact, best FROM scored
