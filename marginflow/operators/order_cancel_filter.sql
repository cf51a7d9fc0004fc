-- Orders kept by each cancellation policy.
WITH latest AS (SELECT id, status, cancelled_on, financial_status FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT 'keep_all' AS policy, id FROM latest
UNION ALL SELECT 'drop_status', id FROM latest WHERE NOT coalesce(status = 'cancelled', false)
UNION ALL SELECT 'drop_cancelled_on', id FROM latest WHERE NOT coalesce(regexp_replace(cancelled_on, '^\s+|\s+$', '', 'g') <> '', false)
UNION ALL SELECT 'drop_either', id FROM latest WHERE NOT (coalesce(status = 'cancelled', false) OR coalesce(regexp_replace(cancelled_on, '^\s+|\s+$', '', 'g') <> '', false))
UNION ALL SELECT 'drop_voided', id FROM latest WHERE NOT coalesce(financial_status = 'voided', false)
