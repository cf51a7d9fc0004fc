-- Latest copy of every order over the whole feed.
SELECT id, order_number, name, created_on, cancelled_on, source_name, tags, status, financial_status, total_line_items_price, total_discounts, total_price, fetched_at FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
