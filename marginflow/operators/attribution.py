"""Ad spend attribution onto report rows keyed by (date, channel, shop_page).

Spend known per shop is added directly; social spend known only per channel
is split over the channel's shops by gross-revenue share; a pinned channel
sends all its spend to one page.  All three are expressed as equi-joins and
unions followed by one grouping, with keys compared null-safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.parse import MONEY

KEYS = ["date", "channel", "shop_page"]


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return cond


def spend_inputs(social_daily: DataFrame, marketplace_daily: DataFrame) -> DataFrame:
    """Spend to attribute: social per (date, channel) 'prorata'; marketplace per shop 'direct'."""
    social = social_daily.select(
        "date", "channel", F.lit(None).cast("string").alias("shop_page"), F.col("spend").cast(MONEY).alias("spend"),
        F.lit("prorata").alias("mode"),
    )
    market = marketplace_daily.select(
        "date", "channel", "shop_page", F.col("spend").cast(MONEY).alias("spend"), F.lit("direct").alias("mode")
    )
    return social.unionByName(market).where(F.col("spend") != 0).select(*KEYS, "mode", "spend")


def prorata_allocation(sales: DataFrame, spend: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Split each spend row over the sales rows sharing its keys, by gross revenue share.

    ``sales`` has ``keys + ['shop_page', 'gross_revenue']``; ``spend`` has
    ``keys + ['spend']`` with one row per key.  Each sales row gets
    s * r / R when R > 0 (a negative revenue takes a negative share), else
    s / k; spend with no sales row goes to shop_page ''.
    """
    keys = list(keys if keys is not None else ["date", "channel"])
    group = Window.partitionBy(*keys)
    shares = sales.select(*keys, "shop_page", F.col("gross_revenue").cast("double").alias("_rev")).withColumns(
        {"_rev_total": F.sum("_rev").over(group), "_k": F.count(F.lit(1)).over(group), "_hit": F.lit(True)}
    )
    s = spend.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col("spend").cast("double").alias("_s"))
    joined = s.join(shares, _null_safe(shares, s, keys), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    amount = (
        F.when(~hit, F.col("_s"))
        .when(F.col("_rev_total") > 0, F.col("_s") * F.col("_rev") / F.col("_rev_total"))
        .otherwise(F.col("_s") / F.col("_k"))
    )
    out = joined.select(
        *[F.col(f"_r_{k}").alias(k) for k in keys],
        F.when(hit, F.col("shop_page")).otherwise(F.lit("")).alias("shop_page"),
        amount.alias("ads_spend"),
    )
    return out.groupBy(*keys, "shop_page").agg(F.sum("ads_spend").alias("ads_spend"))


def pinned_allocation(sales: DataFrame, spend: DataFrame, pins: dict[str, str], keys: list[str] | None = None) -> DataFrame:
    """Pinned channels send spend whole to their page; the rest is split pro rata."""
    keys = list(keys if keys is not None else ["date", "channel"])
    if not pins:
        return prorata_allocation(sales, spend, keys)
    pin_map = F.create_map(*[F.lit(x) for kv in pins.items() for x in kv])
    page = F.try_element_at(pin_map, F.col("channel"))
    pinned = spend.where(page.isNotNull()).select(*keys, page.alias("shop_page"), F.col("spend").cast("double").alias("ads_spend"))
    rest = prorata_allocation(sales, spend.where(page.isNull()), keys)
    return pinned.unionByName(rest).groupBy(*keys, "shop_page").agg(F.sum("ads_spend").alias("ads_spend"))


def direct_attribution(sales_keys: DataFrame, direct: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Direct spend per key, one row per key in sales or spend, with has_sales."""
    keys = list(keys if keys is not None else KEYS)
    s = sales_keys.select(*keys, F.lit(0.0).alias("ads_spend"), F.lit(True).alias("has_sales"))
    d = direct.where(F.col("spend") != 0).select(
        *keys, F.col("spend").cast("double").alias("ads_spend"), F.lit(False).alias("has_sales")
    )
    return s.unionByName(d).groupBy(*keys).agg(
        F.sum("ads_spend").alias("ads_spend"), F.max("has_sales").alias("has_sales")
    )


def attribute_spend(sales: DataFrame, spend: DataFrame, group_keys: list[str],
                    pins: dict[str, str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Sales rows with attributed ad spend, plus rows created by spend; one pass over each input.

    ``spend`` has ``group_keys + ['shop_page', 'mode', 'spend']``.  Mode
    'direct' spend goes to its own shop_page; 'prorata' spend of a pinned
    channel goes whole to the pinned page; other 'prorata' spend is split over
    the group's sales rows by gross revenue share (s * r / R when R > 0, else
    s / k), or to shop_page '' when the group has no sales row.

    Sales and spend rows are unioned and one window per group (nulls equal)
    gives R, k and the spend to split, so neither input is read twice.
    ``carry`` names extra sales columns passed through (null on spend rows).
    """
    carry = list(carry or [])
    carry_types = {f.name: f.dataType for f in sales.schema.fields if f.name in carry}
    metrics = ["orders", "gross_revenue", "cogs", "total_fee", "revenue_recorded"]
    keys = [*group_keys, "shop_page"]
    if pins:
        pin_map = F.create_map(*[F.lit(x) for kv in pins.items() for x in kv])
        pinned_page = F.try_element_at(pin_map, F.col("channel"))
    else:
        pinned_page = F.lit(None).cast("string")
    target = F.when(F.col("mode") == "direct", F.col("shop_page")).otherwise(pinned_page)
    is_targeted = (F.col("mode") == "direct") | pinned_page.isNotNull()
    spend_rows = spend.where(F.col("spend") != 0).select(
        *group_keys,
        F.when(is_targeted, target).alias("shop_page"),
        *[F.lit(None).alias(m) for m in metrics],
        *[F.lit(None).cast(carry_types[c]).alias(c) for c in carry],
        F.lit(False).alias("_is_sales"),
        is_targeted.alias("_targeted"),
        F.col("spend").cast(MONEY).alias("_s"),
    )
    sales_rows = sales.select(
        *keys, *metrics, *carry, F.lit(True).alias("_is_sales"), F.lit(False).alias("_targeted"),
        F.lit(None).cast(MONEY).alias("_s"),
    )
    group = Window.partitionBy(*group_keys)
    rev = F.col("gross_revenue").cast(MONEY)
    split = ~F.col("_is_sales") & ~F.col("_targeted")
    stats = sales_rows.unionByName(spend_rows).withColumns(
        {
            # Decimal sums: the last digit never depends on the order of rows.
            "_rev_total": F.sum(F.when(F.col("_is_sales"), rev)).over(group).cast("double"),
            "_k": F.count_if(F.col("_is_sales")).over(group),
            "_spend": F.sum(F.when(split, F.col("_s"))).over(group).cast("double"),
        }
    )
    share = (
        F.when(F.col("_spend").isNull(), F.lit(0.0))
        .when(F.col("_rev_total") > 0, F.col("_spend") * rev.cast("double") / F.col("_rev_total"))
        .otherwise(F.col("_spend") / F.col("_k"))
    )
    is_sales = F.col("_is_sales")
    keep = is_sales | F.col("_targeted") | (F.col("_k") == 0)
    out_cols = [
        *group_keys,
        F.when(is_sales | F.col("_targeted"), F.col("shop_page")).otherwise(F.lit("")).alias("shop_page"),
        *[
            F.when(is_sales, F.col(m)).otherwise(F.lit(0)).cast("bigint" if m == "orders" else "decimal(18,2)").alias(m)
            for m in metrics
        ],
        F.when(is_sales, share).otherwise(F.col("_s").cast("double")).alias("ads_spend"),
        *carry,
    ]
    return stats.where(keep).select(*out_cols)
