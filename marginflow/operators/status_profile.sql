-- Order counts by status, financial status and presence of a cancellation time.
WITH latest AS (SELECT id, status, financial_status, cancelled_on FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT 'status' AS field, status AS value, count(*) AS orders FROM latest GROUP BY status
UNION ALL SELECT 'financial_status', financial_status, count(*) FROM latest GROUP BY financial_status
UNION ALL SELECT 'cancelled_on', 'set', count(*) FILTER (WHERE coalesce(regexp_replace(cancelled_on, '^\s+|\s+$', '', 'g') <> '', false)) FROM latest
