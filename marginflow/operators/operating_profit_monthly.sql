-- Uses: daily_pnl, expense_dedup
-- Monthly totals of the daily report less the overheads in the cash book.
, cash AS (SELECT date_trunc('month', try_strptime(regexp_replace(recorded_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y')) AS month, coalesce(nullif(regexp_replace(fee_name, '^\s+|\s+$', '', 'g'), ''), 'Khác') AS kind, sum(amount) AS amount
    FROM expense_dedup WHERE lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) = 'sổ quỹ' GROUP BY ALL),
  costs AS (SELECT month, sum(amount) AS overhead, map(list(kind), list(CAST(amount AS DECIMAL(18,2)))) AS kinds FROM cash GROUP BY month),
  sales AS (SELECT date_trunc('month', date) AS month, sum(orders) AS orders, sum(gross_revenue) AS gross_revenue, sum(total_fee) AS total_fee, sum(net_revenue) AS net_revenue,
      sum(cogs) AS cogs, sum(ads_spend) AS ads_spend, sum(gross_margin_amount) AS gross_margin_amount FROM daily_pnl GROUP BY 1)
SELECT CAST(coalesce(s.month, c.month) AS DATE) AS month, coalesce(orders, 0) AS orders, coalesce(gross_revenue, 0) AS gross_revenue, coalesce(total_fee, 0) AS total_fee,
  coalesce(net_revenue, 0) AS net_revenue, coalesce(cogs, 0) AS cogs, coalesce(ads_spend, 0) AS ads_spend, coalesce(gross_margin_amount, 0) AS gross_margin_amount,
  coalesce(overhead, 0) AS overhead, coalesce(kinds, MAP {}) AS overhead_by_type, coalesce(gross_margin_amount, 0) - coalesce(overhead, 0) AS operating_profit
FROM sales s FULL JOIN costs c ON s.month IS NOT DISTINCT FROM c.month
