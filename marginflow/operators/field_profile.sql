-- Order fields whose names suggest cost, bundle, discount or shop data, fields per channel, and variant types.
SELECT "group", path, CAST(count AS BIGINT) AS count, example FROM (
WITH latest AS (SELECT *, coalesce(source_name, 'null') AS ch FROM (SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)),
  li AS (SELECT ch, unnest(line_items) AS li FROM latest),
  sl AS (SELECT ch, unnest(shipping_lines) AS sl FROM latest),
  rf AS (SELECT ch, unnest(refunds) AS r FROM latest),
  rl AS (SELECT ch, unnest(r.refund_line_items) AS l FROM rf),
  leaves AS (
    SELECT ch, 'id' AS path, CAST(id AS VARCHAR) AS v FROM latest
    UNION ALL SELECT ch, 'order_number' AS path, CAST(order_number AS VARCHAR) AS v FROM latest
    UNION ALL SELECT ch, 'name' AS path, CAST(name AS VARCHAR) AS v FROM latest
    UNION ALL SELECT ch, 'created_on' AS path, CAST(created_on AS VARCHAR) AS v FROM latest
    UNION ALL SELECT ch, 'cancelled_on' AS path, CAST(cancelled_on AS VARCHAR) AS v FROM latest
    UNION ALL SELECT ch, 'source_name' AS path, CAST(source_name AS VARCHAR) AS v FROM latest
    UNION ALL SELECT ch, 'tags' AS path, CAST(tags AS VARCHAR) AS v FROM latest
    UNION ALL SELECT ch, 'status' AS path, CAST(status AS VARCHAR) AS v FROM latest
    UNION ALL SELECT ch, 'financial_status' AS path, CAST(financial_status AS VARCHAR) AS v FROM latest
    UNION ALL SELECT ch, 'total_line_items_price' AS path, CAST(total_line_items_price AS VARCHAR) AS v FROM latest
    UNION ALL SELECT ch, 'total_discounts' AS path, CAST(total_discounts AS VARCHAR) AS v FROM latest
    UNION ALL SELECT ch, 'total_price' AS path, CAST(total_price AS VARCHAR) AS v FROM latest
    UNION ALL SELECT ch, 'fetched_at' AS path, CAST(fetched_at AS VARCHAR) AS v FROM latest
    UNION ALL SELECT ch, 'line_items[].product_id', CAST(li.product_id AS VARCHAR) FROM li
    UNION ALL SELECT ch, 'line_items[].variant_id', CAST(li.variant_id AS VARCHAR) FROM li
    UNION ALL SELECT ch, 'line_items[].quantity', CAST(li.quantity AS VARCHAR) FROM li
    UNION ALL SELECT ch, 'line_items[].price', CAST(li.price AS VARCHAR) FROM li
    UNION ALL SELECT ch, 'line_items[].title', CAST(li.title AS VARCHAR) FROM li
    UNION ALL SELECT ch, 'shipping_lines[].price', sl.price FROM sl
    UNION ALL SELECT ch, 'refunds[].id', CAST(r.id AS VARCHAR) FROM rf
    UNION ALL SELECT ch, 'refunds[].processed_at', CAST(r.processed_at AS VARCHAR) FROM rf
    UNION ALL SELECT ch, 'refunds[].created_on', CAST(r.created_on AS VARCHAR) FROM rf
    UNION ALL SELECT ch, 'refunds[].subtotal', CAST(r.subtotal AS VARCHAR) FROM rf
    UNION ALL SELECT ch, 'refunds[].total', CAST(r.total AS VARCHAR) FROM rf
    UNION ALL SELECT ch, 'refunds[].total_price', CAST(r.total_price AS VARCHAR) FROM rf
    UNION ALL SELECT ch, 'refunds[].amount', CAST(r.amount AS VARCHAR) FROM rf
    UNION ALL SELECT ch, 'refunds[].refund_amount', CAST(r.refund_amount AS VARCHAR) FROM rf
    UNION ALL SELECT ch, 'refunds[].refund_line_items[].subtotal', CAST(l.subtotal AS VARCHAR) FROM rl
    UNION ALL SELECT ch, 'refunds[].refund_line_items[].quantity', CAST(l.quantity AS VARCHAR) FROM rl
    UNION ALL SELECT ch, 'refunds[].refund_line_items[].total', CAST(l.total AS VARCHAR) FROM rl
    UNION ALL SELECT ch, 'refunds[].refund_line_items[].line_price', CAST(l.line_price AS VARCHAR) FROM rl
    UNION ALL SELECT ch, 'refunds[].refund_line_items[].total_price', CAST(l.total_price AS VARCHAR) FROM rl
    UNION ALL SELECT ch, 'refunds[].refund_line_items[].amount', CAST(l.amount AS VARCHAR) FROM rl
    UNION ALL SELECT ch, 'refunds[].refund_line_items[].line_item.price', l.line_item.price FROM rl),
  kept AS (SELECT ch, path, v FROM leaves WHERE v IS NOT NULL AND regexp_replace(v, '^\s+|\s+$', '', 'g') <> ''),
  per_channel AS (SELECT ch, path, count(*) AS count, min(v) AS example FROM kept GROUP BY ALL),
  overall AS (SELECT path, sum(count) AS count, min(example) AS example,
      regexp_extract(path, '([^.\[\]]+)(\[\])*$', 1) AS last_name FROM per_channel GROUP BY path),
  variant_rows AS (SELECT unnest(variants) AS v FROM catalog_products)
SELECT 'keyword:cost' AS "group", path, count, example FROM overall WHERE contains(lower(last_name), 'cost')
  UNION ALL SELECT 'keyword:combo' AS "group", path, count, example FROM overall WHERE contains(lower(last_name), 'combo')
  UNION ALL SELECT 'keyword:bundle' AS "group", path, count, example FROM overall WHERE contains(lower(last_name), 'bundle')
  UNION ALL SELECT 'keyword:discount' AS "group", path, count, example FROM overall WHERE contains(lower(last_name), 'discount')
  UNION ALL SELECT 'keyword:shop' AS "group", path, count, example FROM overall WHERE contains(lower(last_name), 'shop')
  UNION ALL SELECT 'keyword:page' AS "group", path, count, example FROM overall WHERE contains(lower(last_name), 'page')
  UNION ALL SELECT 'keyword:tag' AS "group", path, count, example FROM overall WHERE contains(lower(last_name), 'tag')
  UNION ALL SELECT 'channel:' || ch, path, count, example FROM per_channel
  UNION ALL SELECT 'variant_type', coalesce(v.type, 'null'), count(*), min(v.sku) FROM variant_rows GROUP BY coalesce(v.type, 'null')

)
