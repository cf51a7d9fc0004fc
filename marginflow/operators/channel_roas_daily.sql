-- Return on ad spend per day and channel from the daily report.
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
    FROM facts),
  f0 AS (
    SELECT path, modified_at,
      list_transform(string_split(regexp_replace(content, '^' || chr(65279), ''), chr(10)), lambda l: regexp_replace(l, chr(13) || '$', '')) AS lines
    FROM ad_export_files),
  f1 AS (
    SELECT path, modified_at, lines,
      nullif(regexp_replace(substr(list_filter(lines[1:10], lambda l: starts_with(l, 'Tên gian hàng,'))[-1], 15), '^\s+|\s+$', '', 'g'), '') AS shop,
      list_filter(list_transform(list_filter(lines[1:10], lambda l: regexp_matches(l, '^Khoảng thời gian,\s*(\d{1,2}/\d{1,2}/\d{4})\s*-\s*(\d{1,2}/\d{1,2}/\d{4})\s*$')),
        lambda l: {'s': CAST(try_strptime(regexp_extract(l, '^Khoảng thời gian,\s*(\d{1,2}/\d{1,2}/\d{4})\s*-\s*(\d{1,2}/\d{1,2}/\d{4})\s*$', 1), '%d/%m/%Y') AS DATE),
                   'e': CAST(try_strptime(regexp_extract(l, '^Khoảng thời gian,\s*(\d{1,2}/\d{1,2}/\d{4})\s*-\s*(\d{1,2}/\d{1,2}/\d{4})\s*$', 2), '%d/%m/%Y') AS DATE)}),
        lambda p: p.s IS NOT NULL AND p.e IS NOT NULL)[-1] AS period,
      coalesce(list_position(list_transform(lines, lambda l: starts_with(l, 'Thứ tự,')), true), 0) AS hpos
    FROM f0),
  f2 AS (
    SELECT path, modified_at, shop, period, hpos,
      CASE WHEN hpos > 0 THEN list_transform(regexp_extract_all((CASE WHEN (length(lines[hpos]) - length(replace(lines[hpos], '"', ''))) % 2 = 1 THEN lines[hpos] || '"' ELSE lines[hpos] END) || ',', '("(?:[^"]|"")*"|[^,"]*),', 1), lambda f: CASE WHEN regexp_matches(f, '^\s*".*"\s*$') THEN replace(regexp_extract(f, '^\s*"(.*)"\s*$', 1), '""', '"') ELSE f END) END AS header,
      CASE WHEN hpos > 0 THEN list_filter(lines[hpos + 1:], lambda l: length(regexp_replace(l, '^\s+|\s+$', '', 'g')) > 0) ELSE [] END AS after
    FROM f1),
  parsed AS (
    SELECT path, modified_at, shop, period.s AS date, after, header,
      coalesce(list_position(header, 'Chi phí'), 0) AS cost_idx,
      coalesce(list_position(header, 'Tên Dịch vụ Hiển thị'), 0) AS campaign_idx,
      CASE WHEN shop IS NULL OR period IS NULL THEN 'no_shop_or_date'
           WHEN period.s <> period.e THEN 'multi_day'
           WHEN hpos = 0 THEN 'no_header'
           WHEN len(list_filter(after[1:greatest(len(after) - 1, 0)], lambda l: (length(l) - length(replace(l, '"', ''))) % 2 = 1)) > 0 THEN 'bad_table'
           WHEN coalesce(list_position(header, 'Chi phí'), 0) = 0 THEN 'no_cost_column'
           ELSE 'ok' END AS status
    FROM f2),
  export_rows AS (
    SELECT path, shop, date, CAST(pos AS INTEGER) AS row_no,
      CASE WHEN campaign_idx > 0 THEN fields[campaign_idx] END AS campaign,
      coalesce(try_cast(regexp_replace(fields[cost_idx], '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS cost
    FROM (SELECT path, shop, date, cost_idx, campaign_idx, generate_subscripts(after, 1) AS pos, list_transform(regexp_extract_all((CASE WHEN (length(unnest(after)) - length(replace(unnest(after), '"', ''))) % 2 = 1 THEN unnest(after) || '"' ELSE unnest(after) END) || ',', '("(?:[^"]|"")*"|[^,"]*),', 1), lambda f: CASE WHEN regexp_matches(f, '^\s*".*"\s*$') THEN replace(regexp_extract(f, '^\s*"(.*)"\s*$', 1), '""', '"') ELSE f END) AS fields
          FROM parsed WHERE status = 'ok')),
  file_totals AS (
    SELECT p.path, CASE WHEN p.path LIKE 'shopee_ads/%' OR p.path LIKE '%/shopee_ads/%' THEN 'shopee'
                        WHEN p.path LIKE 'tiktok_ads/%' OR p.path LIKE '%/tiktok_ads/%' THEN 'tiktokshop' END AS channel,
      CASE WHEN p.path LIKE 'shopee_ads/%' OR p.path LIKE '%/shopee_ads/%' THEN 0.08
           WHEN p.path LIKE 'tiktok_ads/%' OR p.path LIKE '%/tiktok_ads/%' THEN 0.10 ELSE 0 END AS vat,
      p.shop AS shop_page, p.date, CAST(coalesce(s.total, 0) AS DECIMAL(18,2)) AS spend_before_vat
    FROM parsed p LEFT JOIN (SELECT path, sum(cost) AS total FROM export_rows GROUP BY path) s ON s.path = p.path
    WHERE p.status = 'ok'),
  market AS (
    SELECT channel, shop_page, date, CAST(max(spend_before_vat) AS DECIMAL(18,2)) AS spend_before_vat,
      CAST(round(max(spend_before_vat) * (1 + max(vat)), 2) AS DECIMAL(18,2)) AS spend, count(*) AS files
    FROM file_totals GROUP BY channel, shop_page, date),
  typed AS (
    SELECT ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name, (CASE WHEN coalesce(contains(lower(campaign_name), 'instagram') OR regexp_matches(lower(campaign_name), '(^|[^a-z0-9])ig([^a-z0-9]|$)'), false) THEN 'instagram' ELSE 'facebook' END) AS channel,
      CASE WHEN regexp_matches(date_start, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(date_start AS DATE) END AS date,
      coalesce(try_cast(regexp_replace(spend, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS spend, coalesce(CAST(trunc(try_cast(regexp_replace(impressions, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6))) AS BIGINT), 0) AS impressions, coalesce(CAST(trunc(try_cast(regexp_replace(clicks, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6))) AS BIGINT), 0) AS clicks,
      CAST(coalesce(list_sum(list_transform(coalesce(actions, []), lambda a: coalesce(CAST(try_cast(regexp_replace(a.value, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) AS DOUBLE), 0.0))), 0.0) AS DOUBLE) AS results,
      fetched_at
    FROM ad_insights),
  days AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY ad_id, date ORDER BY fetched_at DESC) = 1),
  refund_ev AS (SELECT id, date, channel, shop_page, unnest(refunds) AS r FROM enriched),
  sales_rows AS (
    SELECT date, channel, shop_page, 1 AS orders, item_revenue - discount AS gross_revenue, cogs, total_fee,
      revenue_recorded_before_refunds AS revenue_recorded FROM enriched
    UNION ALL
    SELECT coalesce(CAST(coalesce((CASE WHEN regexp_matches(substr(r.processed_at, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(r.processed_at, 1, 19) AS TIMESTAMP) END), (CASE WHEN regexp_matches(substr(r.created_on, 1, 19), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_cast(substr(r.created_on, 1, 19) AS TIMESTAMP) END)) + INTERVAL 7 HOUR AS DATE), date), channel, shop_page, 0, -coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0), 0, 0, 0 FROM refund_ev WHERE coalesce(list_sum(list_transform(coalesce(r.refund_line_items, []), lambda l: (CASE WHEN regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') <> '' THEN coalesce(try_cast(regexp_replace(l.subtotal, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) ELSE coalesce(try_cast(regexp_replace(l.line_item.price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) * coalesce(l.quantity, 0) END))), 0) <> 0),
  sales AS (SELECT date, channel, shop_page, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(gross_revenue) AS DECIMAL(18,2)) AS gross_revenue,
      CAST(sum(cogs) AS DECIMAL(18,2)) AS cogs, CAST(sum(total_fee) AS DECIMAL(18,2)) AS total_fee,
      CAST(sum(revenue_recorded) AS DECIMAL(18,2)) AS revenue_recorded
    FROM sales_rows GROUP BY date, channel, shop_page),
  social AS (SELECT date, channel, CAST(round(sum(spend), 2) AS DECIMAL(18,2)) AS spend FROM days GROUP BY date, channel),
  inputs AS (SELECT date, channel, CAST(NULL AS VARCHAR) AS shop_page, 'prorata' AS mode, spend FROM social WHERE spend <> 0
    UNION ALL SELECT date, channel, shop_page, 'direct', spend FROM market WHERE spend <> 0),
  shares AS (SELECT date, channel, shop_page, CAST(gross_revenue AS DOUBLE) AS r,
      sum(CAST(gross_revenue AS DOUBLE)) OVER (PARTITION BY date, channel) AS rr, count(*) OVER (PARTITION BY date, channel) AS k FROM sales),
  prorata AS (SELECT i.date, i.channel, coalesce(s.shop_page, '') AS shop_page,
      sum(CASE WHEN s.shop_page IS NULL THEN CAST(i.spend AS DOUBLE)
               WHEN s.rr > 0 THEN CAST(i.spend AS DOUBLE) * s.r / s.rr
               ELSE CAST(i.spend AS DOUBLE) / s.k END) AS ads_spend
    FROM (SELECT * FROM inputs WHERE mode = 'prorata') i
    LEFT JOIN shares s ON s.date IS NOT DISTINCT FROM i.date AND s.channel IS NOT DISTINCT FROM i.channel
    GROUP BY ALL),
  direct AS (SELECT date, channel, shop_page, CAST(spend AS DOUBLE) AS ads_spend FROM inputs WHERE mode = 'direct'),
  combined AS (
    SELECT date, channel, shop_page, orders, gross_revenue, cogs, total_fee, revenue_recorded, 0.0 AS ads_spend FROM sales
    UNION ALL SELECT date, channel, shop_page, 0, 0, 0, 0, 0, ads_spend FROM direct
    UNION ALL SELECT date, channel, shop_page, 0, 0, 0, 0, 0, ads_spend FROM prorata),
  g AS (SELECT date, channel, shop_page, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(gross_revenue) AS DECIMAL(18,2)) AS gross_revenue,
      CAST(sum(total_fee) AS DECIMAL(18,2)) AS total_fee, CAST(sum(revenue_recorded) AS DECIMAL(18,2)) AS revenue_recorded,
      CAST(sum(cogs) AS DOUBLE) AS cogs, sum(ads_spend) AS ads_spend
    FROM combined GROUP BY date, channel, shop_page),
  daily AS (SELECT date, channel, shop_page, orders, gross_revenue, total_fee, revenue_recorded,
      CAST(gross_revenue - total_fee AS DECIMAL(18,2)) AS net_revenue, cogs, ads_spend,
      CAST(gross_revenue - total_fee AS DOUBLE) - cogs - ads_spend AS gross_margin_amount
    FROM g),
  c AS (SELECT date, channel, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue,
      sum(ads_spend) AS ads_spend, sum(gross_margin_amount) AS gross_margin_amount FROM daily GROUP BY date, channel)
SELECT date, channel, orders, net_revenue, (sign(ads_spend) * floor(abs(ads_spend) * 100 + 0.5) / 100) AS ads_spend,
  CASE WHEN ads_spend <> 0 THEN (sign(CAST(net_revenue AS DOUBLE) / ads_spend) * floor(abs(CAST(net_revenue AS DOUBLE) / ads_spend) * 100 + 0.5) / 100) END AS roas,
  (sign(gross_margin_amount) * floor(abs(gross_margin_amount) * 100 + 0.5) / 100) AS margin_after_ads
FROM c
