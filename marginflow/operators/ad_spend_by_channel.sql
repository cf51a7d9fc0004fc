-- Lifetime spend per channel from campaign-level rows.
WITH typed AS (
    SELECT ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, (CASE WHEN coalesce(contains(lower(campaign_name), 'instagram') OR regexp_matches(lower(campaign_name), '(^|[^a-z0-9])ig([^a-z0-9]|$)'), false) THEN 'instagram' ELSE 'facebook' END) AS channel,
      CASE WHEN regexp_matches(date_start, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(date_start AS DATE) END AS date,
      coalesce(try_cast(regexp_replace(spend, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS spend, coalesce(CAST(trunc(try_cast(regexp_replace(impressions, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6))) AS BIGINT), 0) AS impressions, coalesce(CAST(trunc(try_cast(regexp_replace(clicks, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6))) AS BIGINT), 0) AS clicks,
      CAST(coalesce(list_sum(list_transform(coalesce(actions, []), lambda a: coalesce(CAST(try_cast(regexp_replace(a.value, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) AS DOUBLE), 0.0))), 0.0) AS DOUBLE) AS results,
      fetched_at
    FROM ad_insights),
  days AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY ad_id, date ORDER BY fetched_at DESC) = 1),
  life AS (SELECT ad_id,
      arg_max(ad_name, (date, fetched_at)) FILTER (WHERE ad_name IS NOT NULL) AS ad_name,
      arg_max(campaign_name, (date, fetched_at)) FILTER (WHERE campaign_name IS NOT NULL) AS campaign_name,
      arg_max(adset_id, (date, fetched_at)) AS adset_id,
      arg_max(campaign_id, (date, fetched_at)) AS campaign_id,
      arg_min(adset_name, (date, fetched_at)) FILTER (WHERE adset_name IS NOT NULL) AS adset_name,
      count(DISTINCT date) AS days, CAST(sum(spend) AS DECIMAL(18,2)) AS spend,
      CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, sum(results) AS results
    FROM days GROUP BY ad_id),
  lifetime AS (SELECT ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, (CASE WHEN coalesce(contains(lower(campaign_name), 'instagram') OR regexp_matches(lower(campaign_name), '(^|[^a-z0-9])ig([^a-z0-9]|$)'), false) THEN 'instagram' ELSE 'facebook' END) AS channel,
      days, spend, impressions, clicks, results,
      CASE WHEN impressions > 0 THEN (sign(100.0 * clicks / impressions) * floor(abs(100.0 * clicks / impressions) * 100 + 0.5) / 100) ELSE 0.0 END AS ctr,
      CASE WHEN clicks > 0 THEN (sign(CAST(spend AS DOUBLE) / clicks) * floor(abs(CAST(spend AS DOUBLE) / clicks) * 100 + 0.5) / 100) ELSE 0.0 END AS cpc,
      CASE WHEN results > 0 THEN (sign(CAST(spend AS DOUBLE) / results) * floor(abs(CAST(spend AS DOUBLE) / results) * 100 + 0.5) / 100) END AS cpa
    FROM life),
  g AS (SELECT campaign_id, campaign_name, channel, adset_id, adset_name, GROUPING(adset_id, adset_name) AS gid,
      count(*) AS ads, CAST(sum(spend) AS DECIMAL(18,2)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
      CAST(sum(clicks) AS BIGINT) AS clicks, sum(results) AS results
    FROM lifetime GROUP BY GROUPING SETS ((campaign_id, campaign_name, channel), (campaign_id, campaign_name, channel, adset_id, adset_name))),
  rollup AS (SELECT CASE WHEN gid = 0 THEN 'adset' ELSE 'campaign' END AS level, campaign_id, campaign_name, channel, adset_id, adset_name,
      ads, spend, impressions, clicks, results,
      CASE WHEN impressions > 0 THEN (sign(100.0 * clicks / impressions) * floor(abs(100.0 * clicks / impressions) * 100 + 0.5) / 100) ELSE 0.0 END AS ctr,
      CASE WHEN clicks > 0 THEN (sign(CAST(spend AS DOUBLE) / clicks) * floor(abs(CAST(spend AS DOUBLE) / clicks) * 100 + 0.5) / 100) ELSE 0.0 END AS cpc,
      CASE WHEN results > 0 THEN (sign(CAST(spend AS DOUBLE) / results) * floor(abs(CAST(spend AS DOUBLE) / results) * 100 + 0.5) / 100) END AS cpa
    FROM g)
SELECT channel, CAST(sum(spend) AS DECIMAL(18,2)) AS spend FROM rollup WHERE level = 'campaign' GROUP BY channel
