"""Order-level projections: channel and shop, trading day, revenue, refunds, cancellations.

All of these are narrow transformations over the latest order copies; nested
lines and refunds are summed with higher-order functions inside the JVM, so
none of them shuffles beyond the latest-copy reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.functions import blank_to_null, local_date, money, money_or_null, trim_ws, wall_clock
from marginflow.functions.parse import MONEY
from marginflow.operators.latest import latest_orders

# Shop tag prefixes (compared ignoring case) and the page tag prefix with its decoy.
SHOP_TAG_PREFIXES = ("shopee_", "tiktok_", "lazada_")
PAGE_TAG_PREFIX = "page_"
PAGE_TAG_DECOY = "page_id_"

# Cancellation policies in their declared order.
CANCEL_POLICIES = ("keep_all", "drop_status", "drop_cancelled_on", "drop_either", "drop_voided")

_ACC = "decimal(38,2)"


def _zero() -> Column:
    return F.lit(0).cast(_ACC)


def shop_page_of(tags: Column) -> Column:
    """Shop or page named by the first matching tag; '' when none."""
    parts = F.transform(F.split(tags, ","), lambda t: trim_ws(t))
    shop_re = "^(" + "|".join(SHOP_TAG_PREFIXES) + ")"
    shops = F.filter(parts, lambda t: F.lower(t).rlike(shop_re))
    pages = F.filter(
        parts, lambda t: F.lower(t).startswith(PAGE_TAG_PREFIX) & ~F.lower(t).startswith(PAGE_TAG_DECOY)
    )
    first_shop = F.get(shops, 0)
    first_page = F.get(pages, 0)
    shop_len = len(SHOP_TAG_PREFIXES[0])
    return F.coalesce(
        F.substring(first_shop, shop_len + 1, 1 << 30),
        F.substring(first_page, len(PAGE_TAG_PREFIX) + 1, 1 << 30),
        F.lit(""),
    )


def with_shop_attribution(orders: DataFrame) -> DataFrame:
    return orders.withColumns({"channel": F.col("source_name"), "shop_page": shop_page_of(F.col("tags"))})


def order_shop_attribution(shop_orders: DataFrame) -> DataFrame:
    """Channel (source as given) and shop page per latest order."""
    latest = latest_orders(shop_orders, ["source_name", "tags"])
    return with_shop_attribution(latest).select("id", "channel", "shop_page")


def order_business_date(shop_orders: DataFrame, offset_hours: int = 7) -> DataFrame:
    """Local trading day of each latest order."""
    latest = latest_orders(shop_orders, ["created_on"])
    return latest.select("id", "created_on", local_date("created_on", offset_hours).alias("date"))


def refund_line_value(line: Column) -> Column:
    """A refund line's subtotal when written (even 0), else price times quantity."""
    by_price = money(line["line_item"]["price"]) * F.coalesce(line["quantity"], F.lit(0))
    return F.when(blank_to_null(line["subtotal"]).isNotNull(), money(line["subtotal"])).otherwise(by_price)


def refund_amount(refund: Column) -> Column:
    lines = F.coalesce(refund["refund_line_items"], F.array())
    return F.aggregate(lines, _zero(), lambda acc, ln: (acc + refund_line_value(ln)).cast(_ACC))


def revenue_columns() -> dict[str, Column]:
    """Revenue breakdown of an order row holding the raw header, lines and refunds."""
    refunds = F.coalesce(F.col("refunds"), F.array())
    shipping = F.coalesce(F.col("shipping_lines"), F.array())
    refund_value = F.aggregate(refunds, _zero(), lambda acc, r: (acc + refund_amount(r)).cast(_ACC))
    shipping_fee = F.aggregate(shipping, _zero(), lambda acc, s: (acc + money(s["price"])).cast(_ACC))
    item = money("total_line_items_price")
    disc = money("total_discounts")
    net = item - disc - refund_value
    return {
        "item_revenue": item,
        "discount": disc,
        "refund_value": refund_value.cast(MONEY),
        "shipping_fee": shipping_fee.cast(MONEY),
        "tax": F.lit(0).cast(MONEY),
        "net_revenue": net.cast(MONEY),
        "total_revenue": (net + shipping_fee).cast(MONEY),
    }


REVENUE_INPUTS = ["total_line_items_price", "total_discounts", "refunds", "shipping_lines"]


def order_revenue(shop_orders: DataFrame) -> DataFrame:
    """Items, discount, refunds, shipping, tax, net and total revenue per latest order."""
    latest = latest_orders(shop_orders, REVENUE_INPUTS)
    cols = revenue_columns()
    return latest.select("id", *[cols[k].alias(k) for k in cols])


def refund_date_of(refund: Column, offset_hours: int = 7) -> Column:
    """First readable clock of processed_at, created_on, shifted to the local day."""
    clock = F.coalesce(wall_clock(refund["processed_at"]), wall_clock(refund["created_on"]))
    return F.to_date(clock + F.expr(f"INTERVAL {int(offset_hours)} HOURS"))


def explode_refunds(orders: DataFrame, keep: list[str] | None = None, offset_hours: int = 7) -> DataFrame:
    """One row per refund element with non-zero amount; repeats stay repeated."""
    keep = keep or []
    exploded = orders.select("id", *keep, F.explode(F.col("refunds")).alias("_r"))
    return exploded.select(
        "id",
        *keep,
        F.col("_r.id").alias("refund_id"),
        refund_date_of(F.col("_r"), offset_hours).alias("refund_date"),
        refund_amount(F.col("_r")).cast(MONEY).alias("amount"),
    ).where(F.col("amount") != 0)


def refund_events(shop_orders: DataFrame, offset_hours: int = 7) -> DataFrame:
    """Every non-zero refund with its own local date and value."""
    return explode_refunds(latest_orders(shop_orders, ["refunds"]), offset_hours=offset_hours)


def refund_daily_by_shop(shop_orders: DataFrame, offset_hours: int = 7) -> DataFrame:
    """Refund count, distinct orders and value per refund day, channel and shop."""
    latest = with_shop_attribution(latest_orders(shop_orders, ["refunds", "source_name", "tags"]))
    events = explode_refunds(latest, keep=["channel", "shop_page"], offset_hours=offset_hours)
    return events.groupBy("refund_date", "channel", "shop_page").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.count_distinct("id").alias("orders"),
        F.sum("amount").cast(MONEY).alias("amount"),
    )


def cancel_keep(policy: str) -> Column:
    """Predicate of the orders a cancellation policy keeps; nulls never drop."""
    status_cancel = F.coalesce(F.col("status") == "cancelled", F.lit(False))
    has_cancel_time = F.coalesce(trim_ws("cancelled_on") != "", F.lit(False))
    voided = F.coalesce(F.col("financial_status") == "voided", F.lit(False))
    preds = {
        "keep_all": F.lit(True),
        "drop_status": ~status_cancel,
        "drop_cancelled_on": ~has_cancel_time,
        "drop_either": ~(status_cancel | has_cancel_time),
        "drop_voided": ~voided,
    }
    return preds[policy]


def order_cancel_filter(shop_orders: DataFrame, policies: tuple[str, ...] = CANCEL_POLICIES) -> DataFrame:
    """One (policy, id) row per order each policy keeps, from a single scan."""
    latest = latest_orders(shop_orders, ["status", "cancelled_on", "financial_status"])
    tagged = F.array(*[F.when(cancel_keep(p), F.lit(p)) for p in policies])
    return latest.select(F.explode(F.array_compact(tagged)).alias("policy"), "id")


def status_profile(shop_orders: DataFrame) -> DataFrame:
    """Order counts by status, by financial status, and with a cancellation time."""
    latest = latest_orders(shop_orders, ["status", "financial_status", "cancelled_on"])
    pairs = F.array(
        F.struct(F.lit("status").alias("field"), F.col("status").alias("value")),
        F.struct(F.lit("financial_status").alias("field"), F.col("financial_status").alias("value")),
    )
    by_value = latest.select(F.explode(pairs).alias("p")).groupBy("p.field", "p.value").agg(
        F.count(F.lit(1)).alias("orders")
    )
    cancelled = latest.agg(
        F.lit("cancelled_on").alias("field"),
        F.lit("set").alias("value"),
        F.count_if(F.coalesce(trim_ws("cancelled_on") != "", F.lit(False))).alias("orders"),
    )
    return by_value.unionByName(cancelled)



def order_ingest(shop_orders: DataFrame, since=None) -> DataFrame:
    """Typed view of every landed order row, repeats kept, unreadable fields listed."""
    def unreadable(name: str, parsed: Column) -> Column:
        raw = F.col(name)
        return F.when(raw.isNotNull() & (trim_ws(raw) != "") & parsed.isNull(), F.lit(name))

    created = wall_clock("created_on")
    cancelled = wall_clock("cancelled_on")
    flags = F.array_compact(
        F.array(
            unreadable("created_on", created),
            unreadable("cancelled_on", cancelled),
            unreadable("total_line_items_price", money_or_null("total_line_items_price")),
            unreadable("total_discounts", money_or_null("total_discounts")),
        )
    )
    out = shop_orders.select(
        "id",
        "fetched_at",
        created.alias("created_at"),
        cancelled.alias("cancelled_at"),
        money("total_line_items_price").alias("item_revenue"),
        money("total_discounts").alias("discount"),
        F.coalesce(F.size("line_items"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.size("refunds"), F.lit(0)).cast("bigint").alias("refunds"),
        flags.alias("unreadable"),
    )
    if since is not None:
        out = out.where(F.to_date("created_at") >= F.lit(since).cast("date"))
    return out
