-- Latest counting copy per order: first-day copies, undated orders, or created within 60 days of the fetch day.
WITH f AS (SELECT *, CAST(fetched_at AS DATE) AS fday, min(CAST(fetched_at AS DATE)) OVER () AS first_day FROM shop_orders WHERE id IS NOT NULL)
SELECT id, order_number, name, created_on, cancelled_on, source_name, tags, status, financial_status, total_line_items_price, total_discounts, total_price, fetched_at FROM f WHERE fday = first_day OR (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END) IS NULL OR (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END) >= fday - INTERVAL 60 DAY
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
