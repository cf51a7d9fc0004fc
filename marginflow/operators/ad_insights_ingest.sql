-- Typed ad insight rows, one per landed row.
WITH typed AS (
    SELECT ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, (CASE WHEN coalesce(contains(lower(campaign_name), 'instagram') OR regexp_matches(lower(campaign_name), '(^|[^a-z0-9])ig([^a-z0-9]|$)'), false) THEN 'instagram' ELSE 'facebook' END) AS channel,
      CASE WHEN regexp_matches(date_start, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(date_start AS DATE) END AS date,
      coalesce(try_cast(regexp_replace(spend, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS spend, coalesce(CAST(trunc(try_cast(regexp_replace(impressions, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6))) AS BIGINT), 0) AS impressions, coalesce(CAST(trunc(try_cast(regexp_replace(clicks, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6))) AS BIGINT), 0) AS clicks,
      CAST(coalesce(list_sum(list_transform(coalesce(actions, []), lambda a: coalesce(CAST(try_cast(regexp_replace(a.value, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) AS DOUBLE), 0.0))), 0.0) AS DOUBLE) AS results,
      fetched_at
    FROM ad_insights)
SELECT * FROM typed
