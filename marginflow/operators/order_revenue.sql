-- Revenue breakdown of each latest order copy.
WITH latest AS (SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
b AS (SELECT id, 
  coalesce(try_cast(regexp_replace(total_line_items_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS item_revenue,
  coalesce(try_cast(regexp_replace(total_discounts, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS discount,
  CAST(coalesce(list_sum(list_transform(coalesce(refunds, []), lambda r: coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0))), 0) AS DECIMAL(18,2)) AS refund_value,
  CAST(coalesce(list_sum(list_transform(coalesce(shipping_lines, []), lambda s: coalesce(try_cast(regexp_replace(s.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))))), 0) AS DECIMAL(18,2)) AS shipping_fee FROM latest)
SELECT id, item_revenue, discount, refund_value, shipping_fee, CAST(0 AS DECIMAL(18,2)) AS tax,
  CAST(item_revenue - discount - refund_value AS DECIMAL(18,2)) AS net_revenue,
  CAST(item_revenue - discount - refund_value + shipping_fee AS DECIMAL(18,2)) AS total_revenue
FROM b
