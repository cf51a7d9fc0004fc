-- Uses: daily_pnl
-- Totals of the 7, 30 and 365 days up to every day on which a channel and shop has any of them.
, input AS MATERIALIZED (SELECT * FROM daily_pnl WHERE date IS NOT NULL),
  days AS (SELECT DISTINCT w.n, i.channel, i.shop_page, CAST(i.date + k.k AS DATE) AS day FROM input i, (SELECT unnest([7, 30, 365]) AS n) w, (SELECT CAST(unnest(range(365)) AS INTEGER) AS k) k
    WHERE k.k < w.n AND i.date + k.k <= (SELECT max(date) FROM input))
SELECT d.n AS window_days, d.day AS date, d.channel, d.shop_page, sum(orders) AS orders, sum(gross_revenue) AS gross_revenue, sum(total_fee) AS total_fee,
  sum(revenue_recorded) AS revenue_recorded, sum(net_revenue) AS net_revenue, sum(cogs) AS cogs, sum(ads_spend) AS ads_spend, sum(gross_margin_amount) AS gross_margin_amount,
  CASE WHEN sum(net_revenue) = 0 THEN 0 ELSE round(100 * sum(gross_margin_amount) / sum(net_revenue), 1) END AS gross_margin_pct
FROM days d JOIN input i ON i.channel IS NOT DISTINCT FROM d.channel AND i.shop_page IS NOT DISTINCT FROM d.shop_page AND i.date BETWEEN d.day - (d.n - 1) AND d.day
GROUP BY ALL
