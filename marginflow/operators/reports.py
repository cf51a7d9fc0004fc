"""Profit-and-loss reports: per order, per day, per channel and shop, per month.

``order_facts`` builds one row per latest order with everything the reports
need (date, channel, shop, revenue, refunds, cost of goods, fees) and is the
table to persist and share across report sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions import blank_to_null, day_of_text, local_date, pct_1dp, trim_ws
from marginflow.functions.parse import MONEY
from marginflow.operators import attribution
from marginflow.operators.costs import order_line_costs
from marginflow.operators.fees import CASH_BOOK, UNNAMED_FEE, empty_fee_map, order_fee_columns, order_keys, with_recorded_revenue
from marginflow.operators.latest import latest_orders
from marginflow.operators.orders import refund_amount, refund_date_of, revenue_columns, shop_page_of

KEYS = ["date", "channel", "shop_page"]
SALES_INPUTS = [
    "name", "order_number", "created_on", "source_name", "tags", "total_line_items_price", "total_discounts", "refunds",
]
ENRICHED_COLUMNS = [
    "id", "date", "channel", "shop_page", "item_revenue", "discount", "refund_value", "gross_revenue", "cogs",
    "total_fee", "has_fee_data", "revenue_recorded", "revenue_recorded_before_refunds",
]
DAILY_COLUMNS = [
    "date", "channel", "shop_page", "orders", "gross_revenue", "total_fee", "revenue_recorded", "net_revenue",
    "cogs", "ads_spend", "gross_margin_amount", "gross_margin_pct",
]
CHANNEL_COLUMNS = [
    "channel", "shop_page", "orders", "gross_revenue", "total_fee", "revenue_recorded", "net_revenue", "cogs",
    "ads_spend", "gross_margin_amount", "gross_margin_pct", "net_profit_after_ads", "fee_breakdown",
]


def sales_facts(header: DataFrame, offset_hours: int = 7) -> DataFrame:
    """Date, channel, shop, revenue and non-zero refund events of latest orders (``SALES_INPUTS``)."""
    rev = revenue_columns()
    refund_structs = F.filter(
        F.transform(
            F.coalesce(F.col("refunds"), F.array()),
            lambda r: F.struct(
                refund_date_of(r, offset_hours).alias("refund_date"), refund_amount(r).cast(MONEY).alias("amount")
            ),
        ),
        lambda e: e["amount"] != 0,
    )
    events = header.select(
        "id", "name", "order_number", "created_on", "source_name", "tags",
        "total_line_items_price", "total_discounts", "refunds",
        refund_structs.alias("refund_events"),
    )
    # Refund value is the sum of the (non-zero) refund amounts computed once above.
    refund_value = F.aggregate(
        "refund_events", F.lit(0).cast("decimal(38,2)"), lambda acc, e: (acc + e["amount"]).cast("decimal(38,2)")
    ).cast(MONEY)
    return events.select(
        "id", "name", "order_number",
        local_date("created_on", offset_hours).alias("date"),
        F.col("source_name").alias("channel"),
        shop_page_of(F.col("tags")).alias("shop_page"),
        rev["item_revenue"].alias("item_revenue"),
        rev["discount"].alias("discount"),
        refund_value.alias("refund_value"),
        "refund_events",
    ).withColumn("net_revenue", (F.col("item_revenue") - F.col("discount") - F.col("refund_value")).cast(MONEY))


def revenue_facts(shop_orders: DataFrame) -> DataFrame:
    """Facts for jobs that need sales rows and their revenue only: cost and fees are 0 and not looked up."""
    zero = F.lit(0).cast(MONEY)
    unused = {c: zero for c in ("cogs", "total_fee", "revenue_recorded_before_refunds")}
    return sales_facts(latest_orders(shop_orders, SALES_INPUTS)).withColumns(unused)


def order_facts(
    shop_orders: DataFrame,
    variants: DataFrame,
    costs: DataFrame,
    fee_totals: DataFrame,
    offset_hours: int = 7,
    first_day=None,
    last_day=None,
) -> DataFrame:
    """Enriched latest orders plus their fee keys and non-zero refund events.

    One row per order id whether or not it matches a fee, variant or cost.
    Extra columns beyond ``ENRICHED_COLUMNS``: ``name``, ``order_number`` and
    ``refund_events`` (array of refund_date, amount).  ``first_day`` and
    ``last_day`` keep the orders placed in that range, before any cost or fee
    is looked up.

    Two latest-copy reductions (header with refunds; lines) each read their
    own columns once.  The fee keys come from the same reduction as the header,
    so its shuffle is reused.  All parts come out hash-partitioned by id, so
    joining them back together adds no shuffle.
    """
    header = latest_orders(shop_orders, SALES_INPUTS)
    lines = latest_orders(shop_orders, ["line_items"] if first_day is None else ["line_items", "created_on"])
    if first_day is not None:
        placed = local_date("created_on", offset_hours).between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
        header, lines = header.where(placed), lines.where(placed)
    cogs = order_line_costs(lines, variants, costs)
    fee = order_fee_columns(header, fee_totals)
    enriched = (
        sales_facts(header, offset_hours).join(cogs, "id", "left")
        .join(fee.select("id", "total_fee", "has_fee_data"), "id", "left")
        .withColumns(
            {
                "cogs": F.coalesce(F.col("cogs"), F.lit(0)).cast(MONEY),
                "total_fee": F.coalesce(F.col("total_fee"), F.lit(0).cast(MONEY)),
                "has_fee_data": F.coalesce(F.col("has_fee_data"), F.lit(False)),
            }
        )
    )
    return with_recorded_revenue(enriched).withColumn("gross_revenue", F.col("net_revenue")).select(
        *ENRICHED_COLUMNS, "name", "order_number", "refund_events"
    )


def enriched_orders(facts: DataFrame) -> DataFrame:
    return facts.select(*ENRICHED_COLUMNS)


def daily_contributions(facts: DataFrame) -> DataFrame:
    """Per order, its rows of the daily sales part: its metrics on the order date, each refund on its own date.

    Both come from a single ``explode``, so the order facts are computed once.
    """
    zero = F.lit(0).cast(MONEY)
    order_row = F.struct(
        F.col("date").alias("date"),
        F.lit(1).cast("bigint").alias("orders"),
        (F.col("item_revenue") - F.col("discount")).cast(MONEY).alias("gross_revenue"),
        F.col("cogs").cast(MONEY).alias("cogs"),
        F.col("total_fee").cast(MONEY).alias("total_fee"),
        F.col("revenue_recorded_before_refunds").cast(MONEY).alias("revenue_recorded"),
    )
    refund_rows = F.transform(
        "refund_events",
        lambda e: F.struct(
            F.coalesce(e["refund_date"], F.col("date")).alias("date"),
            F.lit(0).cast("bigint").alias("orders"),
            (-e["amount"]).cast(MONEY).alias("gross_revenue"),
            zero.alias("cogs"),
            zero.alias("total_fee"),
            zero.alias("revenue_recorded"),
        ),
    )
    rows = facts.select("id", "channel", "shop_page", F.explode(F.concat(F.array(order_row), refund_rows)).alias("r"))
    return rows.select("id", "r.date", "channel", "shop_page", "r.orders", "r.gross_revenue", "r.cogs", "r.total_fee",
                       "r.revenue_recorded")


def total_contributions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", "channel", "shop_page").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("gross_revenue").cast(MONEY).alias("gross_revenue"),
        F.sum("cogs").cast(MONEY).alias("cogs"),
        F.sum("total_fee").cast(MONEY).alias("total_fee"),
        F.sum("revenue_recorded").cast(MONEY).alias("revenue_recorded"),
    )


def daily_sales(facts: DataFrame) -> DataFrame:
    """Sales part of the daily report, one row per date, channel and shop."""
    return total_contributions(daily_contributions(facts))


def _margins(df: DataFrame) -> DataFrame:
    net = (F.col("gross_revenue") - F.col("total_fee")).cast(MONEY)
    margin = net.cast("double") - F.col("cogs").cast("double") - F.col("ads_spend")
    return df.withColumn("net_revenue", net).withColumns(
        {
            "cogs": F.col("cogs").cast("double"),
            "gross_margin_amount": margin,
        }
    ).withColumn("gross_margin_pct", pct_1dp(F.col("gross_margin_amount"), F.col("net_revenue")))


def report_with_spend(sales: DataFrame, spend: DataFrame, group_keys: list[str],
                      pins: dict[str, str] | None, carry: list[str] | None = None) -> DataFrame:
    """One row per report key: sales metrics summed and all ad spend attributed.

    ``spend`` has ``group_keys + ['shop_page', 'mode', 'spend']`` (see
    ``attribution.attribute_spend``).  ``sales`` and ``spend`` are each read once.
    """
    keys = [*group_keys, "shop_page"]
    carry = list(carry or [])
    rows = attribution.attribute_spend(sales, spend, group_keys, pins, carry)
    return rows.groupBy(*keys).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in carry],
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("gross_revenue").cast(MONEY).alias("gross_revenue"),
        F.sum("cogs").cast(MONEY).alias("cogs"),
        F.sum("total_fee").cast(MONEY).alias("total_fee"),
        F.sum("revenue_recorded").cast(MONEY).alias("revenue_recorded"),
        F.sum("ads_spend").alias("ads_spend"),
    )


def daily_from_sales(sales: DataFrame, spend_inputs: DataFrame, pins: dict[str, str] | None = None) -> DataFrame:
    """Daily report rows from the grouped sales part and the spend to attribute (unordered)."""
    combined = report_with_spend(sales, spend_inputs, ["date", "channel"], pins)
    return _margins(combined).select(*DAILY_COLUMNS)


def daily_pnl(facts: DataFrame, spend_inputs: DataFrame, pins: dict[str, str] | None = None) -> DataFrame:
    """Profit and loss per local day, channel and shop, ordered by key."""
    return daily_from_sales(daily_sales(facts), spend_inputs, pins).orderBy(*KEYS)


def totals_with_fee_breakdown(facts: DataFrame, by_type: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: order count, summed sales, cost and fees, and the fee amounts by name as a map.

    One pass over ``facts``: every order emits a metrics row and its two fee
    keys.  Rows are summed per (group, key) before the join to the per-type fee
    table, so the join sees one row per group and distinct key, not per order.
    """
    zero = F.lit(0).cast(MONEY)
    metric_row = F.struct(
        F.lit(None).cast("string").alias("join_field"), F.lit(None).cast("string").alias("join_key"),
        F.lit(1).alias("orders"), F.col("gross_revenue").alias("gross_revenue"), F.col("cogs").alias("cogs"),
        F.col("total_fee").alias("total_fee"), F.col("revenue_recorded").alias("revenue_recorded"),
    )

    def key_row(field: str, key: str):
        return F.struct(
            F.lit(field).alias("join_field"), F.col(key).alias("join_key"), F.lit(0).alias("orders"),
            zero.alias("gross_revenue"), zero.alias("cogs"), zero.alias("total_fee"), zero.alias("revenue_recorded"),
        )

    rows = order_keys(facts).select(
        *keys,
        F.explode(F.array(metric_row, key_row("name", "_name_key"), key_row("order_number", "_number_key"))).alias("r"),
    ).where(F.col("r.join_field").isNull() | F.col("r.join_key").isNotNull())
    metrics = ["orders", "gross_revenue", "cogs", "total_fee", "revenue_recorded"]
    per_key = rows.groupBy(*keys, "r.join_field", "r.join_key").agg(
        *[F.sum(f"r.{m}").alias(m) for m in metrics], F.count(F.lit(1)).alias("_holders")
    )
    fees = by_type.select("join_field", "join_key", "fee_name", F.col("amount").alias("_each"))
    cond = (per_key["join_field"] == fees["join_field"]) & (per_key["join_key"] == fees["join_key"])
    joined = per_key.join(fees, cond, "left").select(
        *[per_key[k] for k in keys], *metrics, "fee_name",
        # Every order that holds the key carries its fees.
        (F.col("_each") * F.col("_holders")).cast("decimal(38,2)").alias("_amount"),
    )
    per_name = joined.groupBy(*keys, "fee_name").agg(
        *[F.sum(m).alias(m) for m in metrics], F.sum("_amount").cast(MONEY).alias("_amount")
    )
    entry = F.when(F.col("fee_name").isNotNull(), F.struct(F.col("fee_name"), F.col("_amount").alias("amount")))
    return per_name.groupBy(*keys).agg(
        F.sum(F.when(F.col("fee_name").isNull(), F.col("orders"))).cast("bigint").alias("orders"),
        *[
            F.sum(F.when(F.col("fee_name").isNull(), F.col(m))).cast(MONEY).alias(m)
            for m in ("gross_revenue", "cogs", "total_fee", "revenue_recorded")
        ],
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("fee_breakdown"),
    )


def channel_pnl(
    facts: DataFrame,
    by_type: DataFrame,
    marketplace_totals: DataFrame,
    social_by_channel: DataFrame,
    pins: dict[str, str] | None = None,
) -> DataFrame:
    """Lifetime profit and loss per channel and shop, ordered by gross revenue descending."""
    keys = ["channel", "shop_page"]
    totals = totals_with_fee_breakdown(facts, by_type, keys)
    spend = marketplace_totals.select(*keys, F.lit("direct").alias("mode"), "spend").unionByName(
        social_by_channel.select("channel", F.lit(None).cast("string").alias("shop_page"), F.lit("prorata").alias("mode"), "spend")
    )
    combined = report_with_spend(totals, spend, ["channel"], pins, carry=["fee_breakdown"])
    report = _margins(combined).withColumns(
        {
            "net_profit_after_ads": F.col("gross_margin_amount"),
            "fee_breakdown": F.coalesce(F.col("fee_breakdown"), empty_fee_map()),
        }
    )
    return report.select(*CHANNEL_COLUMNS).orderBy(F.col("gross_revenue").desc())


def sales_summary(facts: DataFrame, by_type: DataFrame) -> DataFrame:
    """Per channel and shop: sales, fees and cost of the given orders, no ad spend."""
    totals = totals_with_fee_breakdown(facts, by_type, ["channel", "shop_page"])
    report = _margins(totals.withColumn("ads_spend", F.lit(0.0))).withColumn(
        "net_profit_after_ads", F.col("gross_margin_amount")
    )
    return report.select(*CHANNEL_COLUMNS).orderBy(F.col("gross_revenue").desc())


def period_pnl(daily: DataFrame, start=None, end=None, grain: str = "month") -> DataFrame:
    """Re-total daily rows per calendar period, percentages recomputed from the sums."""
    rows = daily.where(F.col("date").isNotNull())
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end).cast("date"))
    period = F.trunc("date", grain)
    agg = rows.groupBy(period.alias("period_start"), "channel", "shop_page").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("gross_revenue").cast(MONEY).alias("gross_revenue"),
        F.sum("total_fee").cast(MONEY).alias("total_fee"),
        F.sum("revenue_recorded").cast(MONEY).alias("revenue_recorded"),
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
        F.sum("cogs").alias("cogs"),
        F.sum("ads_spend").alias("ads_spend"),
        F.sum("gross_margin_amount").alias("gross_margin_amount"),
    )
    return agg.withColumn("gross_margin_pct", pct_1dp(F.col("gross_margin_amount"), F.col("net_revenue")))


def fee_estimate(daily: DataFrame, days: int = 30) -> DataFrame:
    """Trailing fee rate per channel and shop, applied to revenue without settled fees."""
    rows = daily.where(F.col("date").isNotNull())
    trailing = (
        Window.partitionBy("channel", "shop_page")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(days - 1), 0)
    )
    fee = F.sum(F.col("total_fee").cast("double")).over(trailing)
    rec = F.sum(F.col("revenue_recorded").cast("double")).over(trailing)
    rate = F.when(rec > 0, fee / rec)
    unsettled = F.greatest(F.col("gross_revenue") - F.col("revenue_recorded"), F.lit(0)).cast("double")
    return rows.select(
        "date", "channel", "shop_page", rate.alias("fee_rate"), (rate * unsettled).alias("estimated_fee")
    )


def channel_roas_daily(daily: DataFrame) -> DataFrame:
    """Return on ad spend per day and channel: revenue after refunds and fees over attributed spend.

    roas = net_revenue / ads_spend and margin_after_ads from the daily report,
    rounded half away from zero to 2 decimals; roas is null on days without spend.
    """
    from marginflow.functions import round_half_away

    per = daily.groupBy("date", "channel").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
        F.sum("ads_spend").alias("ads_spend"),
        F.sum("gross_margin_amount").alias("gross_margin_amount"),
    )
    return per.select(
        "date", "channel", "orders", "net_revenue",
        round_half_away(F.col("ads_spend"), 2).alias("ads_spend"),
        F.when(F.col("ads_spend") != 0, round_half_away(F.col("net_revenue").cast("double") / F.col("ads_spend"), 2)).alias("roas"),
        round_half_away(F.col("gross_margin_amount"), 2).alias("margin_after_ads"),
    )


TOTALLED = ["orders", "gross_revenue", "total_fee", "revenue_recorded", "net_revenue", "cogs", "ads_spend", "gross_margin_amount"]


def rolling_pnl(daily: DataFrame, last_day, windows: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Totals over the last days per channel and shop, as of every day up to ``last_day``.

    Every shop gets a row for each calendar day since its first, so a window's total is the running total
    less that of the row a window earlier: one pass for windows of any length.  Sums are decimals, so
    nothing is left over from subtraction.  Days whose window is empty are left out.
    """
    shop = ["channel", "shop_page"]
    rows = daily.where(F.col("date").isNotNull()).select("date", *shop, *[F.col(c).cast("decimal(38,8)").alias(c) for c in TOTALLED], F.lit(1).alias("rows"))
    days = rows.groupBy(*shop).agg(F.explode(F.sequence(F.min("date"), F.lit(last_day).cast("date"))).alias("date"))
    blank = days.select("date", *shop, *[F.lit(0).cast("decimal(38,8)").alias(c) for c in TOTALLED], F.lit(0).alias("rows"))
    metrics = [*TOTALLED, "rows"]
    every_day = rows.unionByName(blank).groupBy("date", *shop).agg(*[F.sum(c).alias(c) for c in metrics])
    in_order = Window.partitionBy(*shop).orderBy("date")
    running = every_day.select("date", *shop, F.struct(*[F.sum(c).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in metrics]).alias("total"))
    earlier = running.select("date", *shop, "total", *[F.lag("total", n).over(in_order).alias(f"before_{n}") for n in windows])

    def within(n: int) -> Column:
        past = F.col(f"before_{n}")
        return F.struct(F.lit(n).alias("window_days"), *[(F.col("total")[c] - F.coalesce(past[c], F.lit(0))).alias(c) for c in metrics])

    found = earlier.select("date", *shop, F.explode(F.array(*map(within, windows))).alias("w")).where("w.rows > 0")
    money = ["gross_revenue", "total_fee", "revenue_recorded", "net_revenue"]
    kinds = {"orders": "bigint", **dict.fromkeys(money, MONEY)}
    out = found.select("w.window_days", "date", *shop, *[F.col(f"w.{c}").cast(kinds.get(c, "double")).alias(c) for c in TOTALLED])
    return out.withColumn("gross_margin_pct", pct_1dp(F.col("gross_margin_amount"), F.col("net_revenue")))


def operating_profit_monthly(daily: DataFrame, deduped_expenses: DataFrame) -> DataFrame:
    """Profit per calendar month after overheads: the cash-book rows of the expense exports, which belong to no order."""
    metrics = [c for c in TOTALLED if c != "revenue_recorded"]
    zero = F.lit(0).cast(MONEY)
    sales = daily.groupBy(F.trunc("date", "month").alias("month")).agg(*[F.sum(c).alias(c) for c in metrics])
    overheads = deduped_expenses.where(F.lower(trim_ws("source")) == CASH_BOOK).groupBy(
        F.trunc(day_of_text("recorded_date"), "month").alias("month"), F.coalesce(blank_to_null("fee_name"), F.lit(UNNAMED_FEE)).alias("fee_name")
    ).agg(F.sum("amount").cast(MONEY).alias("amount"))
    by_type = overheads.groupBy("month").agg(
        F.sum("amount").cast(MONEY).alias("overhead"), F.map_from_entries(F.sort_array(F.collect_list(F.struct("fee_name", "amount")))).alias("overhead_by_type")
    )
    both = sales.unionByName(by_type, allowMissingColumns=True).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in [*metrics, "overhead"]], F.first("overhead_by_type", ignorenulls=True).alias("overhead_by_type")
    )
    kinds = {"orders": "bigint", "cogs": "double", "ads_spend": "double", "gross_margin_amount": "double"}
    out = both.select(
        "month", *[F.coalesce(F.col(c), zero).cast(kinds.get(c, MONEY)).alias(c) for c in [*metrics, "overhead"]],
        F.coalesce("overhead_by_type", empty_fee_map()).alias("overhead_by_type"),
    )
    return out.withColumn("operating_profit", F.col("gross_margin_amount") - F.col("overhead").cast("double"))


def changed_days(published: DataFrame, refreshed: DataFrame, least: float = 0.005) -> DataFrame:
    """Rows of a refreshed daily report that are new or whose fees, cost or ad spend moved by more than ``least``.

    Columns named ``old_`` hold the published values, null for a new row.
    """
    watched = ["total_fee", "revenue_recorded", "cogs", "ads_spend"]
    shown = [*watched, "gross_margin_amount"]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*KEYS, F.struct(*shown).alias(name))

    both = side(published, "old").unionByName(side(refreshed, "new"), allowMissingColumns=True)
    rows = both.groupBy(*KEYS).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    moved = F.col("old").isNull()
    for c in watched:
        moved = moved | (F.abs(F.col(f"new.{c}") - F.col(f"old.{c}")) > least)
    return rows.where(F.col("new").isNotNull() & moved).select(
        *KEYS, *[F.col(f"{name}.{c}").alias(prefix + c) for c in shown for name, prefix in (("old", "old_"), ("new", ""))]
    )
