-- One row per latest order with date, channel, shop, revenue, cost of goods and fees.
WITH dedup AS (
    SELECT file, row_no, regexp_replace(doc_no, '^\s+|\s+$', '', 'g') AS doc_no, recorded_date, fee_name, source, reference, coalesce(try_cast(regexp_replace(amount_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS amount
    FROM expense_rows WHERE regexp_replace(doc_no, '^\s+|\s+$', '', 'g') <> ''
    QUALIFY row_number() OVER (PARTITION BY recorded_date, regexp_replace(doc_no, '^\s+|\s+$', '', 'g'), fee_name, coalesce(try_cast(regexp_replace(amount_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ORDER BY file, row_no) = 1),
  routed0 AS (
    SELECT file, row_no,
      CASE WHEN source IN ('shopee', 'tiktokshop', 'lazada') THEN 'name'
           WHEN source IN ('facebook', 'instagram', 'zalo', 'zalo-oa', 'admin', 'pos', 'other', 'web') THEN 'order_number' END AS join_field,
      CASE WHEN source IN ('shopee', 'tiktokshop', 'lazada') THEN doc_no
           WHEN source IN ('facebook', 'instagram', 'zalo', 'zalo-oa', 'admin', 'pos', 'other', 'web')
             THEN nullif(regexp_extract(regexp_replace(reference, '^\s+|\s+$', '', 'g'), '(\d+)$', 1), '') END AS join_key,
      coalesce(nullif(regexp_replace(fee_name, '^\s+|\s+$', '', 'g'), ''), 'Khác') AS fee_name, source, amount
    FROM dedup),
  routed AS (SELECT * FROM routed0 WHERE join_key IS NOT NULL),
  totals AS (SELECT join_field, join_key, first(source ORDER BY file, row_no) AS channel,
    CAST(sum(amount) AS DECIMAL(18,2)) AS total_fee FROM routed GROUP BY join_field, join_key),
  rows AS (
    SELECT file, file_mtime, row_no, nullif(regexp_replace(alias, '^\s+|\s+$', '', 'g'), '') AS alias, nullif(regexp_replace(bundle_sku, '^\s+|\s+$', '', 'g'), '') AS bundle_sku, nullif(regexp_replace(bundle_name, '^\s+|\s+$', '', 'g'), '') AS bundle_name,
      nullif(regexp_replace(component_sku, '^\s+|\s+$', '', 'g'), '') AS component_sku,
      coalesce(try_cast(regexp_replace(qty_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)), CAST(0 AS DECIMAL(18,4))) AS qty
    FROM combo_sheet_rows),
  filled AS (
    SELECT file, file_mtime, row_no, component_sku, qty,
      coalesce(last_value(bundle_sku IGNORE NULLS) OVER (PARTITION BY file, alias ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               first_value(bundle_sku IGNORE NULLS) OVER (PARTITION BY file, alias ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS bundle_sku,
      coalesce(last_value(bundle_name IGNORE NULLS) OVER (PARTITION BY file, alias ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               first_value(bundle_name IGNORE NULLS) OVER (PARTITION BY file, alias ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS bundle_name
    FROM rows),
  kept AS (SELECT * FROM filled WHERE bundle_sku IS NOT NULL AND component_sku IS NOT NULL),
  newest AS (SELECT * FROM kept QUALIFY dense_rank() OVER (PARTITION BY bundle_sku ORDER BY file_mtime DESC, file DESC) = 1),
  bom AS (SELECT bundle_sku, component_sku, max(bundle_name) AS bundle_name, CAST(sum(qty) AS DECIMAL(18,4)) AS qty
    FROM newest GROUP BY bundle_sku, component_sku),
  listed AS (SELECT regexp_replace(sku, '^\s+|\s+$', '', 'g') AS sku,
    coalesce(try_cast(regexp_replace(cost_text, '[^0-9.\-]', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS unit_cost
  FROM cost_sheet_rows WHERE regexp_replace(sku, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(sku, '^\s+|\s+$', '', 'g') ORDER BY file_mtime DESC, file DESC, row_no DESC) = 1),
  rollup AS (SELECT b.bundle_sku, CAST(sum(coalesce(l.unit_cost, 0) * b.qty) AS DECIMAL(18,4)) AS unit_cost
    FROM bom b LEFT JOIN listed l ON l.sku = b.component_sku GROUP BY b.bundle_sku),
  overrides AS (SELECT regexp_replace(sku, '^\s+|\s+$', '', 'g') AS sku, coalesce(try_cast(regexp_replace(gia_von, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)), CAST(0 AS DECIMAL(18,4))) AS unit_cost
    FROM cost_overrides WHERE regexp_replace(sku, '^\s+|\s+$', '', 'g') <> ''
    QUALIFY row_number() OVER (PARTITION BY regexp_replace(sku, '^\s+|\s+$', '', 'g') ORDER BY row_no DESC) = 1),
  cands AS (
    SELECT sku, unit_cost, 'override' AS origin, 3 AS prio FROM overrides
    UNION ALL SELECT bundle_sku, unit_cost, 'bundle', 2 FROM rollup
    UNION ALL SELECT sku, CAST(unit_cost AS DECIMAL(18,4)), 'listed', 1 FROM listed),
  effective AS (SELECT sku, CAST(unit_cost AS DECIMAL(18,4)) AS unit_cost, origin FROM cands
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY prio DESC) = 1),
  variants AS (SELECT v.id AS variant_id, coalesce(v.sku, '') AS sku FROM (
    SELECT seq, unnest(variants) AS v, generate_subscripts(variants, 1) AS pos FROM catalog_products)
  WHERE v.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY seq DESC, pos DESC) = 1),
  latest AS (SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
  lines AS (SELECT id, unnest(line_items) AS li FROM latest),
  cogs AS (SELECT l.id, sum(coalesce(e.unit_cost * l.li.quantity, 0)) AS cogs
    FROM lines l LEFT JOIN variants v ON v.variant_id = l.li.variant_id LEFT JOIN effective e ON e.sku = v.sku GROUP BY l.id),
  o AS (SELECT id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name_key, CAST(order_number AS VARCHAR) AS number_key, coalesce(CAST((CASE WHEN regexp_matches(substr(created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(created_on, 1, 19) AS TIMESTAMP) END) + INTERVAL 7 HOUR AS DATE), (CASE WHEN regexp_matches(substr(created_on, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(substr(created_on, 1, 10) AS DATE) END)) AS date,
      source_name AS channel, coalesce(substr(list_filter(list_transform(string_split(tags, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: regexp_matches(lower(t), '^(shopee_|tiktok_|lazada_)'))[1], 8), substr(list_filter(list_transform(string_split(tags, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: starts_with(lower(t), 'page_') AND NOT starts_with(lower(t), 'page_id_'))[1], 6), '') AS shop_page,
      coalesce(try_cast(regexp_replace(total_line_items_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS item_revenue, coalesce(try_cast(regexp_replace(total_discounts, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS discount,
      CAST(coalesce(list_sum(list_transform(coalesce(refunds, []), lambda r: coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0))), 0) AS DECIMAL(18,2)) AS refund_value, refunds
    FROM latest),
  facts AS (SELECT o.id, o.date, o.channel, o.shop_page, o.item_revenue, o.discount, o.refund_value,
      CAST(o.item_revenue - o.discount - o.refund_value AS DECIMAL(18,2)) AS gross_revenue,
      CAST(coalesce(c.cogs, 0) AS DECIMAL(18,2)) AS cogs,
      CAST(coalesce(n.total_fee, 0) + coalesce(m.total_fee, 0) AS DECIMAL(18,2)) AS total_fee,
      (n.join_key IS NOT NULL OR m.join_key IS NOT NULL) AS has_fee_data,
      o.name_key, o.number_key, o.refunds
    FROM o LEFT JOIN cogs c ON c.id = o.id
      LEFT JOIN (SELECT * FROM totals WHERE join_field = 'name') n ON n.join_key = o.name_key
      LEFT JOIN (SELECT * FROM totals WHERE join_field = 'order_number') m ON m.join_key = o.number_key),
  enriched AS (SELECT id, date, channel, shop_page, item_revenue, discount, refund_value, gross_revenue, cogs, total_fee, has_fee_data,
      CAST(CASE WHEN has_fee_data THEN gross_revenue ELSE 0 END AS DECIMAL(18,2)) AS revenue_recorded,
      CAST(CASE WHEN has_fee_data THEN item_revenue - discount ELSE 0 END AS DECIMAL(18,2)) AS revenue_recorded_before_refunds,
      name_key, number_key, refunds
    FROM facts)
SELECT id, date, channel, shop_page, item_revenue, discount, refund_value, gross_revenue, cogs, total_fee, has_fee_data,
  revenue_recorded, revenue_recorded_before_refunds FROM enriched
