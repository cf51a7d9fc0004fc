-- Channel of each distinct campaign id and name.
SELECT DISTINCT campaign_id, campaign_name, (CASE WHEN coalesce(contains(lower(campaign_name), 'instagram') OR regexp_matches(lower(campaign_name), '(^|[^a-z0-9])ig([^a-z0-9]|$)'), false) THEN 'instagram' ELSE 'facebook' END) AS channel FROM ad_insights
