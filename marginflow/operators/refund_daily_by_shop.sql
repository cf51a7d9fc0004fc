-- Refund count, distinct orders and value per refund day, channel and shop.
WITH latest AS (SELECT id, refunds, source_name, tags FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
ev AS (SELECT id, source_name AS channel, coalesce(substr(list_filter(list_transform(string_split(tags, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: regexp_matches(lower(t), '^(shopee_|tiktok_|lazada_)'))[1], 8), substr(list_filter(list_transform(string_split(tags, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: starts_with(lower(t), 'page_') AND NOT starts_with(lower(t), 'page_id_'))[1], 6), '') AS shop_page, unnest(refunds) AS r FROM latest),
v AS (SELECT id, channel, shop_page, CAST(coalesce((CASE WHEN regexp_matches(substr(r.processed_at, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(r.processed_at, 1, 19) AS TIMESTAMP) END), (CASE WHEN regexp_matches(substr(r.created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(r.created_on, 1, 19) AS TIMESTAMP) END)) + INTERVAL 7 HOUR AS DATE) AS refund_date, coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0) AS amount FROM ev)
SELECT refund_date, channel, shop_page, count(*) AS refunds, count(DISTINCT id) AS orders,
  CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM v WHERE amount <> 0 GROUP BY ALL
