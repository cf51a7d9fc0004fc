"""Marketplace ad report files: a short preamble, then a campaign table.

Each file arrives whole as one text value (``path``, ``modified_at``,
``content``).  Parsing runs as JVM-side array expressions over the file's
lines, so a file is handled inside one task with no Python worker:

* the shop comes from the ``Tên gian hàng,`` line and the day from the
  ``Khoảng thời gian,dd/MM/yyyy - dd/MM/yyyy`` line, both among the first ten
  lines (never from the file name);
* the table starts at the first line beginning ``Thứ tự,``; fields are split on
  commas outside double quotes, doubled quotes standing for one quote;
* the cost is the column named exactly ``Chi phí`` (another column starts with
  the same words).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions import trim_ws
from marginflow.functions.parse import MONEY

# Report labels, as the marketplace writes them.
SHOP_LABEL = "Tên gian hàng,"
PERIOD_LABEL = "Khoảng thời gian,"
HEADER_START = "Thứ tự,"
COST_COLUMN = "Chi phí"
CAMPAIGN_COLUMN = "Tên Dịch vụ Hiển thị"
PREAMBLE_LINES = 10

# Folder prefix -> (channel, VAT rate) of each marketplace's ad reports.
DEFAULT_MARKETPLACES = {"shopee_ads/": ("shopee", 0.08), "tiktok_ads/": ("tiktokshop", 0.10)}

AUDIT_STATUSES = ("no_shop_or_date", "multi_day", "no_header", "bad_table", "no_cost_column", "ok")

# A comma with an even number of quotes after it lies outside any quoted field.
_SPLIT_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_PERIOD_RE = r"^Khoảng thời gian,\s*(\d{2}/\d{2}/\d{4})\s*-\s*(\d{2}/\d{2}/\d{4})\s*$"


def _quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line; an unterminated quote (a cut-off last row) is closed first."""
    balanced = F.when(_quote_count(line) % 2 == 1, F.concat(line, F.lit('"'))).otherwise(line)
    raw = F.split(balanced, _SPLIT_OUTSIDE_QUOTES, -1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(f, r'^\s*"(.*)"\s*$', 1), '""', '"')
        return F.when(f.rlike(r'^\s*".*"\s*$'), inner).otherwise(f)

    return F.transform(raw, unquote)


def _dmy(c: Column) -> Column:
    return F.to_date(F.try_to_timestamp(c, F.lit("dd/MM/yyyy")))


def parse_files(files: DataFrame) -> DataFrame:
    """Per file: shop, period, header position, status and the table lines.

    Output columns: path, modified_at, shop, date, status, lines_after
    (non-empty table lines), header (field array), cost_idx, campaign_idx.
    """
    text = F.regexp_replace(F.col("content"), "^\\x{FEFF}", "")
    lines = F.transform(F.split(text, "\n", -1), lambda l: F.regexp_replace(l, "\r$", ""))
    step1 = files.select("path", "modified_at", lines.alias("_lines"))

    pre = F.transform(F.slice(F.col("_lines"), 1, PREAMBLE_LINES), trim_ws)
    shop_lines = F.filter(pre, lambda l: l.startswith(SHOP_LABEL))
    shop_raw = F.get(shop_lines, F.size(shop_lines) - 1)
    shop = trim_ws(F.substring(shop_raw, len(SHOP_LABEL) + 1, 1 << 30))
    periods = F.filter(
        F.transform(
            F.filter(pre, lambda l: l.rlike(_PERIOD_RE)),
            lambda l: F.struct(
                _dmy(F.regexp_extract(l, _PERIOD_RE, 1)).alias("start"),
                _dmy(F.regexp_extract(l, _PERIOD_RE, 2)).alias("end"),
            ),
        ),
        lambda p: p["start"].isNotNull() & p["end"].isNotNull(),
    )
    period = F.get(periods, F.size(periods) - 1)
    header_pos = F.array_position(F.transform(F.col("_lines"), lambda l: l.startswith(HEADER_START)), True)

    step2 = step1.select(
        "path", "modified_at", "_lines",
        F.when(shop != "", shop).alias("shop"),
        period.alias("_period"),
        header_pos.alias("_hpos"),
    )
    after = F.filter(
        F.slice(F.col("_lines"), F.col("_hpos").cast("int") + 1, 1 << 30),
        lambda l: F.length(trim_ws(l)) > 0,
    )
    step3 = step2.select(
        "path", "modified_at", "shop", "_period", "_hpos",
        F.when(F.col("_hpos") > 0, csv_fields(F.get(F.col("_lines"), F.col("_hpos").cast("int") - 1))).alias("header"),
        F.when(F.col("_hpos") > 0, after).otherwise(F.array().cast("array<string>")).alias("lines_after"),
    )
    n = F.size("lines_after")
    odd_inside = F.exists(
        F.slice(F.col("lines_after"), 1, F.greatest(n - 1, F.lit(0))), lambda l: _quote_count(l) % 2 == 1
    )
    cost_idx = F.array_position(F.col("header"), COST_COLUMN)
    status = (
        F.when(F.col("shop").isNull() | F.col("_period").isNull(), F.lit("no_shop_or_date"))
        .when(F.col("_period.start") != F.col("_period.end"), F.lit("multi_day"))
        .when(F.col("_hpos") == 0, F.lit("no_header"))
        .when(F.coalesce(odd_inside, F.lit(False)), F.lit("bad_table"))
        .when(F.coalesce(cost_idx, F.lit(0)) == 0, F.lit("no_cost_column"))
        .otherwise(F.lit("ok"))
    )
    return step3.select(
        "path", "modified_at", "shop",
        F.col("_period.start").alias("date"),
        status.alias("status"),
        "lines_after", "header",
        cost_idx.cast("int").alias("cost_idx"),
        F.array_position(F.col("header"), CAMPAIGN_COLUMN).cast("int").alias("campaign_idx"),
    )


def channel_of_path(path: Column, marketplaces: dict = DEFAULT_MARKETPLACES) -> tuple[Column, Column]:
    """(channel, VAT rate) from the folder a report sits in; null outside known folders."""
    channel = F.lit(None).cast("string")
    vat = F.lit(None).cast("decimal(6,4)")
    for prefix, (name, rate) in reversed(list(marketplaces.items())):
        hit = path.startswith(prefix) | path.contains("/" + prefix)
        channel = F.when(hit, F.lit(name)).otherwise(channel)
        vat = F.when(hit, F.lit(rate).cast("decimal(6,4)")).otherwise(vat)
    return channel, vat


def _cost_of(line: Column, cost_idx: Column) -> Column:
    """The ``Chi phí`` field of one table line read as a number; missing, '-' or junk gives 0."""
    text = F.get(csv_fields(line), cost_idx - 1)
    return F.coalesce(trim_ws(text).try_cast(MONEY), F.lit(0).cast(MONEY))


def file_cost_total(parsed: DataFrame) -> Column:
    """Sum of a parsed file's costs, computed within its row (0 for a header-only file)."""
    return F.aggregate(
        "lines_after", F.lit(0).cast("decimal(38,2)"), lambda acc, l: (acc + _cost_of(l, F.col("cost_idx"))).cast("decimal(38,2)")
    ).cast(MONEY)


def ad_export_rows(parsed: DataFrame) -> DataFrame:
    """Campaign cost rows of accepted files: path, shop, date, row_no, campaign, cost."""
    ok = parsed.where(F.col("status") == "ok")
    rows = ok.select("path", "shop", "date", "cost_idx", "campaign_idx", F.posexplode("lines_after").alias("pos", "line"))
    fields = csv_fields(F.col("line"))
    cost = _cost_of(F.col("line"), F.col("cost_idx"))
    campaign = F.when(F.col("campaign_idx") > 0, F.get(fields, F.col("campaign_idx") - 1))
    return rows.select(
        "path", "shop", "date", (F.col("pos") + 1).cast("int").alias("row_no"), campaign.alias("campaign"),
        cost.alias("cost"),
    )


def ad_export_ingest(ad_export_files: DataFrame) -> DataFrame:
    return ad_export_rows(parse_files(ad_export_files))


def file_summary(parsed: DataFrame) -> DataFrame:
    """One row per file without its lines: status, shop, date, table rows and cost total of accepted files."""
    ok = F.col("status") == "ok"
    return parsed.select(
        "path", "modified_at", "status", "shop", "date",
        F.when(ok, F.size("lines_after")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.when(ok, file_cost_total(parsed)).alias("spend_before_vat"),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """First failing check per summarised file, its table rows and accepted copies of its shop-day."""
    ok = F.col("status") == "ok"
    # Only accepted files share a group; each of the others, often without shop or date, has its own.
    same_day = Window.partitionBy("shop", "date", F.when(~ok, F.col("path")))
    copies = F.when(ok, F.count_if(ok).over(same_day)).otherwise(F.lit(0)).cast("bigint")
    return files.select("path", "status", "shop", "date", "rows", copies.alias("copies"))


def ad_export_audit(ad_export_files: DataFrame) -> DataFrame:
    return audit_files(file_summary(parse_files(ad_export_files)))
