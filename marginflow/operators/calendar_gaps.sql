-- Days from 2025-07-01 to 2026-06-30 without a report, per shop with any report.
WITH f0 AS (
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
  shops AS (SELECT DISTINCT channel, shop_page FROM market),
  grid AS (SELECT channel, shop_page, CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS missing_date FROM shops)
SELECT g.channel, g.shop_page, g.missing_date FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM market m WHERE m.channel IS NOT DISTINCT FROM g.channel
  AND m.shop_page IS NOT DISTINCT FROM g.shop_page AND m.date = g.missing_date)
