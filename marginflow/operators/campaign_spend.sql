-- Per campaign spend, impressions, clicks and ratios with the account total.
WITH typed AS (
    SELECT ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, (CASE WHEN coalesce(contains(lower(campaign_name), 'instagram') OR regexp_matches(lower(campaign_name), '(^|[^a-z0-9])ig([^a-z0-9]|$)'), false) THEN 'instagram' ELSE 'facebook' END) AS channel,
      CASE WHEN regexp_matches(date_start, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(date_start AS DATE) END AS date,
      coalesce(try_cast(regexp_replace(spend, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS spend, coalesce(CAST(trunc(try_cast(regexp_replace(impressions, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6))) AS BIGINT), 0) AS impressions, coalesce(CAST(trunc(try_cast(regexp_replace(clicks, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6))) AS BIGINT), 0) AS clicks,
      CAST(coalesce(list_sum(list_transform(coalesce(actions, []), lambda a: coalesce(CAST(try_cast(regexp_replace(a.value, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) AS DOUBLE), 0.0))), 0.0) AS DOUBLE) AS results,
      fetched_at
    FROM ad_insights),
  days AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY ad_id, date ORDER BY fetched_at DESC) = 1),
  c AS (SELECT campaign_id, arg_max(campaign_name, (date, fetched_at)) FILTER (WHERE campaign_name IS NOT NULL) AS campaign_name,
      CAST(sum(spend) AS DECIMAL(18,2)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks
    FROM days GROUP BY campaign_id)
SELECT campaign_id, campaign_name, spend, impressions, clicks,
  CASE WHEN impressions > 0 THEN (sign(100.0 * clicks / impressions) * floor(abs(100.0 * clicks / impressions) * 100 + 0.5) / 100) ELSE 0.0 END AS ctr,
  CASE WHEN clicks > 0 THEN (sign(CAST(spend AS DOUBLE) / clicks) * floor(abs(CAST(spend AS DOUBLE) / clicks) * 100 + 0.5) / 100) ELSE 0.0 END AS cpc,
  (SELECT CAST(sum(spend) AS DECIMAL(18,2)) FROM days) AS total_spend
FROM c
