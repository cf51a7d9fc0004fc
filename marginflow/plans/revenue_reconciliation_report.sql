-- Every scored reconciliation hypothesis with one best row per check.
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
  scored AS (SELECT *, row_number() OVER (ORDER BY abs_diff, ord) = 1 AS best FROM s)
SELECT 'order_matrix' AS "check", hypothesis, total, diff, abs_diff, days_exact, best FROM scored
UNION ALL SELECT 'refund_formula', formula, total, diff, abs_diff, days_exact, best FROM (WITH latest AS (SELECT id, created_on, refunds FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
  vals AS (SELECT 'price_qty' AS hypothesis, coalesce(CAST((CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) + INTERVAL 7 HOUR AS DATE), (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END)) AS date, coalesce(list_sum(list_transform(coalesce(refunds, []), lambda r: coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0)))), 0))), 0) AS v FROM latest UNION ALL SELECT 'price_only' AS hypothesis, coalesce(CAST((CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) + INTERVAL 7 HOUR AS DATE), (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END)) AS date, coalesce(list_sum(list_transform(coalesce(refunds, []), lambda r: coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))))), 0))), 0) AS v FROM latest UNION ALL SELECT 'price_qty_dedup' AS hypothesis, coalesce(CAST((CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) + INTERVAL 7 HOUR AS DATE), (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END)) AS date, coalesce(list_sum(list_transform(coalesce(list_filter(coalesce(refunds, []), lambda r, i: r.id IS NULL OR NOT list_contains(list_transform(refunds[1:i - 1], lambda x: x.id), r.id)), []), lambda r: coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0)))), 0))), 0) AS v FROM latest UNION ALL SELECT 'line_field' AS hypothesis, coalesce(CAST((CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) + INTERVAL 7 HOUR AS DATE), (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END)) AS date, coalesce(list_sum(list_transform(coalesce(refunds, []), lambda r: coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) WHEN regexp_replace(l.total, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.total, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) WHEN regexp_replace(l.line_price, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.line_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) WHEN regexp_replace(l.total_price, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.total_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) WHEN regexp_replace(l.amount, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE (coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0)) END))), 0))), 0) AS v FROM latest UNION ALL SELECT 'refund_field' AS hypothesis, coalesce(CAST((CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) + INTERVAL 7 HOUR AS DATE), (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END)) AS date, coalesce(list_sum(list_transform(coalesce(refunds, []), lambda r: (CASE WHEN regexp_replace(r.total_price, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(r.total_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) WHEN regexp_replace(r.amount, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(r.amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) WHEN regexp_replace(r.refund_amount, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(r.refund_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) WHEN regexp_replace(r.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(r.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) WHEN regexp_replace(r.total, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(r.total, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE 0 END))), 0) AS v FROM latest UNION ALL SELECT 'subtotal_only' AS hypothesis, coalesce(CAST((CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) + INTERVAL 7 HOUR AS DATE), (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END)) AS date, coalesce(list_sum(list_transform(coalesce(refunds, []), lambda r: coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))))), 0))), 0) AS v FROM latest),
  computed AS (SELECT hypothesis, date, sum(v) AS value FROM vals GROUP BY ALL),
  h AS (SELECT * FROM (VALUES (0, 'price_qty'), (1, 'price_only'), (2, 'price_qty_dedup'), (3, 'line_field'), (4, 'refund_field'), (5, 'subtotal_only')) t(ord, hypothesis)),
  grid AS (SELECT c.date, CAST(c.refund_value AS DOUBLE) AS control, h.ord, h.hypothesis FROM control_totals c, h),
  j AS (SELECT g.*, coalesce(CAST(x.value AS DOUBLE), 0.0) AS value FROM grid g LEFT JOIN computed x
    ON x.hypothesis = g.hypothesis AND x.date = g.date),
  s AS (SELECT ord, hypothesis, sum(value) AS total, sum(value) - sum(control) AS diff, sum(abs(value - control)) AS abs_diff,
      CAST(count(*) FILTER (WHERE value = control) AS BIGINT) AS days_exact FROM j GROUP BY ord, hypothesis),
  scored AS (SELECT *, row_number() OVER (ORDER BY abs_diff, ord) = 1 AS best FROM s)
SELECT hypothesis AS formula, total, diff, abs_diff, days_exact, best FROM scored
)
UNION ALL SELECT 'refund_dating', rule, total, diff, abs_diff, days_exact, best FROM (WITH latest AS (SELECT id, created_on, refunds FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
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
)
