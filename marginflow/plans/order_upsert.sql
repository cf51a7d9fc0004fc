-- Orders fetched before 2026-03-01 as state, later copies merged when created within 60 days of it.
WITH st AS (SELECT id, order_number, name, created_on, cancelled_on, source_name, tags, status, financial_status, total_line_items_price, total_discounts, total_price, fetched_at, 0 AS src FROM shop_orders WHERE id IS NOT NULL AND fetched_at < TIMESTAMP '2026-03-01 00:00:00'),
  fr AS (SELECT id, order_number, name, created_on, cancelled_on, source_name, tags, status, financial_status, total_line_items_price, total_discounts, total_price, fetched_at, 1 AS src FROM shop_orders WHERE id IS NOT NULL AND fetched_at >= TIMESTAMP '2026-03-01 00:00:00'
    AND coalesce((CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END) >= DATE '2026-03-01' - INTERVAL 60 DAY, false))
SELECT id, order_number, name, created_on, cancelled_on, source_name, tags, status, financial_status, total_line_items_price, total_discounts, total_price, fetched_at FROM (SELECT * FROM st UNION ALL SELECT * FROM fr)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY src DESC, fetched_at DESC) = 1
