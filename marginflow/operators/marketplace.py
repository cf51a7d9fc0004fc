"""Marketplace ad spend: daily per shop with VAT, lifetime totals, calendar gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions import integer_text, money
from marginflow.functions.parse import MONEY
from marginflow.sources.ad_exports import (
    CAMPAIGN_COLUMN, COST_COLUMN, DEFAULT_MARKETPLACES, channel_of_path, csv_fields, file_cost_total, file_summary, parse_files,
)

# Report columns that count something, as the marketplace names them.
COUNT_COLUMNS = {"views": "Số lượt xem", "clicks": "Số lượt click", "conversions": "Lượt chuyển đổi"}
SALES_COLUMN = "Doanh số"


def with_vat(daily: DataFrame) -> DataFrame:
    """spend = spend_before_vat * (1 + vat), rounded half away from zero to cents (exact decimals)."""
    gross = F.col("spend_before_vat") * (F.lit(1) + F.coalesce(F.col("vat"), F.lit(0).cast("decimal(6,4)")))
    return daily.withColumn("spend", F.round(gross, 2).cast(MONEY))


def daily_from_files(files: DataFrame, marketplaces: dict = DEFAULT_MARKETPLACES) -> DataFrame:
    """Daily spend from summarised report files: the largest file per (channel, shop, day) wins.

    Early downloads of a day are incomplete.  Rejected files take no part.
    """
    channel, vat = channel_of_path(F.col("path"), marketplaces)
    accepted = files.where(F.col("status") == "ok").select(
        channel.alias("channel"), F.col("shop").alias("shop_page"), "date", vat.alias("vat"), "spend_before_vat"
    )
    per_day = accepted.groupBy("channel", "shop_page", "date").agg(
        F.max("spend_before_vat").alias("spend_before_vat"),
        F.max("vat").alias("vat"),
        F.count(F.lit(1)).alias("files"),
    )
    return with_vat(per_day).select(
        "channel", "shop_page", "date", F.col("spend_before_vat").cast(MONEY), "spend",
        F.col("files").cast("bigint"),
    )


def marketplace_ad_daily(ad_export_files: DataFrame, marketplaces: dict = DEFAULT_MARKETPLACES) -> DataFrame:
    return daily_from_files(file_summary(parse_files(ad_export_files)), marketplaces)


def marketplace_ad_totals(daily: DataFrame) -> DataFrame:
    """Lifetime spend and active days per shop."""
    return daily.groupBy("channel", "shop_page").agg(
        F.count("date").alias("days"),
        F.sum("spend_before_vat").cast(MONEY).alias("spend_before_vat"),
        F.sum("spend").cast(MONEY).alias("spend"),
    )


def calendar_gaps(daily: DataFrame, start, end) -> DataFrame:
    """Days in [start, end] on which a shop that has any report has none.

    The date grid is generated per shop with ``sequence`` (no cross join),
    then reported days are removed with a null-safe anti join.
    """
    start_c = F.lit(start).cast("date")
    end_c = F.lit(end).cast("date")
    shops = daily.select("channel", "shop_page").distinct()
    grid = shops.where(start_c <= end_c).select(
        "channel", "shop_page", F.explode(F.sequence(start_c, end_c)).alias("missing_date")
    )
    have = daily.select(
        F.col("channel").alias("_c"), F.col("shop_page").alias("_s"), F.col("date").alias("_d")
    ).where(F.col("_d").isNotNull())
    cond = (
        grid["channel"].eqNullSafe(have["_c"])
        & grid["shop_page"].eqNullSafe(have["_s"])
        & (grid["missing_date"] == have["_d"])
    )
    return grid.join(have, cond, "left_anti")


def marketplace_ad_audit(daily: DataFrame, start, end) -> DataFrame:
    """Per shop: active days, spend before and after VAT, and missing days in the range."""
    totals = marketplace_ad_totals(daily)
    gaps = calendar_gaps(daily, start, end).groupBy("channel", "shop_page").agg(
        F.count(F.lit(1)).alias("missing_days")
    )
    cond = totals["channel"].eqNullSafe(gaps["channel"]) & totals["shop_page"].eqNullSafe(gaps["shop_page"])
    return totals.join(gaps, cond, "left").select(
        totals["channel"], totals["shop_page"], "days", "spend_before_vat", "spend",
        F.coalesce(F.col("missing_days"), F.lit(0)).cast("bigint").alias("missing_days"),
    )


def ratio(numerator, denominator, factor: int = 1):
    """A rate from exact decimals, half away from zero to 2 places; null when the divisor is 0."""
    exact = F.col(numerator).cast("decimal(20,2)") * factor / F.col(denominator).cast("decimal(20,2)")
    return F.when(F.col(denominator) != 0, F.round(exact, 2).cast("double"))


def marketplace_campaign_report(ad_export_files: DataFrame, marketplaces: dict = DEFAULT_MARKETPLACES) -> DataFrame:
    """Lifetime reach, sales, cost and return per marketplace ad campaign.

    Of several downloads for one shop and day the one with the largest total cost counts, whole.  Columns
    are found by their header, so reports may order them differently; what is missing or unreadable is 0.
    """
    parsed = parse_files(ad_export_files).where("status = 'ok'")
    channel, vat = channel_of_path(F.col("path"), marketplaces)
    best = parsed.groupBy(channel.alias("channel"), F.col("shop").alias("shop_page"), "date").agg(
        F.max_by(F.struct("header", "lines_after", vat.alias("vat")), F.struct(file_cost_total(parsed), "modified_at", "path")).alias("file")
    )
    lines = best.select("channel", "shop_page", "date", "file.header", "file.vat", F.explode("file.lines_after").alias("line"))
    fields = lines.select("channel", "shop_page", "date", "vat", "header", csv_fields(F.col("line")).alias("fields"))

    def named(column: str):
        at = F.array_position("header", column).cast("int")
        return F.when(at > 0, F.get("fields", at - 1))

    totals = fields.groupBy("channel", "shop_page", named(CAMPAIGN_COLUMN).alias("campaign")).agg(
        F.count_distinct("date").alias("days"),
        *[F.sum(integer_text(named(column))).alias(name) for name, column in COUNT_COLUMNS.items()],
        F.sum(money(named(SALES_COLUMN))).cast(MONEY).alias("sales"),
        F.sum(money(named(COST_COLUMN))).cast(MONEY).alias("spend_before_vat"),
        F.max("vat").alias("vat"),
    )
    return with_vat(totals).select(
        "channel", "shop_page", "campaign", "days", *COUNT_COLUMNS, "sales", "spend_before_vat", "spend",
        F.coalesce(ratio("clicks", "views", 100), F.lit(0.0)).alias("ctr"), ratio("spend", "conversions").alias("cpa"),
        ratio("sales", "spend_before_vat").alias("roas"),
    )
