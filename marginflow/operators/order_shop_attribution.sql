-- Channel and shop page of each latest order copy.
WITH latest AS (SELECT id, source_name, tags FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT id, source_name AS channel, coalesce(substr(list_filter(list_transform(string_split(tags, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: regexp_matches(lower(t), '^(shopee_|tiktok_|lazada_)'))[1], 8), substr(list_filter(list_transform(string_split(tags, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: starts_with(lower(t), 'page_') AND NOT starts_with(lower(t), 'page_id_'))[1], 6), '') AS shop_page FROM latest
