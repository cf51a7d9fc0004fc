-- Five cancellation policies x two date rules scored on daily order counts.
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
SELECT split_part(hypothesis, '/', 1) AS policy, split_part(hypothesis, '/', 2) AS date_rule, total, diff, abs_diff, days_exact, best
FROM scored
