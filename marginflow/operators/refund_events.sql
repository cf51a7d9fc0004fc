-- One row per non-zero refund of each latest order copy, with its own local date.
WITH latest AS (SELECT id, refunds FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
ev AS (SELECT id, unnest(refunds) AS r FROM latest)
SELECT id, r.id AS refund_id, CAST(coalesce((CASE WHEN regexp_matches(substr(r.processed_at, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(r.processed_at, 1, 19) AS TIMESTAMP) END), (CASE WHEN regexp_matches(substr(r.created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(r.created_on, 1, 19) AS TIMESTAMP) END)) + INTERVAL 7 HOUR AS DATE) AS refund_date, CAST(coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0) AS DECIMAL(18,2)) AS amount
FROM ev WHERE coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0) <> 0
