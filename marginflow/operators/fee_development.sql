-- Uses: expense_dedup, expense_key_routing, order_fee_join, order_business_date, order_shop_attribution
-- Share of the final fees of a month's orders that is recorded within some days of each sale.
, routed AS (SELECT r.join_field, r.join_key, r.amount, CAST(try_strptime(regexp_replace(e.recorded_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) AS day FROM expense_key_routing r JOIN expense_dedup e USING (file, row_no)),
  placed AS (SELECT o.id, regexp_replace(o.name, '^\s+|\s+$', '', 'g') AS name, CAST(o.order_number AS VARCHAR) AS number, d.date, s.channel, j.total_fee FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1) o
    JOIN order_business_date d USING (id) JOIN order_shop_attribution s USING (id) JOIN order_fee_join j USING (id) WHERE j.has_fee_data AND d.date IS NOT NULL),
  fees AS (SELECT p.id, r.day, r.amount FROM placed p JOIN routed r ON r.join_field = 'name' AND r.join_key = p.name
    UNION ALL SELECT p.id, r.day, r.amount FROM placed p JOIN routed r ON r.join_field = 'order_number' AND r.join_key = p.number),
  known AS (SELECT p.id, a.n, coalesce(sum(f.amount) FILTER (f.day <= p.date + a.n), 0) AS amount
    FROM placed p JOIN (SELECT unnest([0, 3, 5, 7, 10, 14, 30, 60]) AS n) a ON true JOIN fees f ON f.id = p.id GROUP BY p.id, a.n)
SELECT CAST(date_trunc('month', p.date) AS DATE) AS order_month, p.channel, k.n AS age_days, count(*) AS orders, sum(k.amount) AS known_fee, sum(p.total_fee) AS final_fee,
  CASE WHEN sum(p.total_fee) <> 0 THEN 100.0 * CAST(sum(k.amount) AS DOUBLE) / CAST(sum(p.total_fee) AS DOUBLE) END AS known_pct,
  coalesce(last_day(CAST(date_trunc('month', p.date) AS DATE)) + k.n <= (SELECT max(day) FROM routed), false) AS observed
FROM placed p JOIN known k USING (id) GROUP BY ALL
