-- Uses: ad_insights_ingest
-- Each feed replayed under refetch windows: for every window the latest copy it still fetches, beside the final one.
, copies AS (
    SELECT 'orders' AS feed, CAST(id AS VARCHAR) AS record, fetched_at, try_cast(CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN substr(created_on, 1, 10) END AS DATE) AS start,
      CAST(coalesce(list_sum(list_transform(coalesce(refunds, []), lambda r: coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0))), 0) AS DECIMAL(18,2))  AS amount, {'a': status, 'b': financial_status, 'c': cancelled_on} AS other FROM shop_orders
    UNION ALL SELECT 'ads', ad_id || ' ' || date, fetched_at, date, spend, {'a': NULL, 'b': NULL, 'c': NULL} FROM ad_insights_ingest WHERE date IS NOT NULL),
  marked AS (SELECT *, min(fetched_at) OVER (PARTITION BY feed, record) AS first_at FROM copies),
  windows AS (SELECT 'orders' AS feed, unnest([7, 14, 30, 60, 90]) AS days UNION ALL SELECT 'ads', unnest([1, 3, 7, 14, 30])),
  kept AS (SELECT w.days, m.* FROM marked m JOIN windows w USING (feed)
    WHERE m.fetched_at = m.first_at OR m.start IS NULL OR CAST(m.fetched_at AS DATE) - m.start <= w.days
    QUALIFY row_number() OVER (PARTITION BY feed, days, record ORDER BY fetched_at DESC) = 1),
  final AS (SELECT * FROM copies QUALIFY row_number() OVER (PARTITION BY feed, record ORDER BY fetched_at DESC) = 1)
SELECT feed, days AS window_days, count(*) AS records, count(*) FILTER (k.amount <> f.amount OR k.other IS DISTINCT FROM f.other) AS stale,
  sum(k.amount) AS kept_amount, sum(f.amount) AS final_amount
FROM kept k JOIN final f USING (feed, record) GROUP BY feed, days
