"""Settlement fees: deduplicate exports, route rows to order keys, join fees to orders.

Fees are summed per key before any join, so joining them to orders can never
multiply order rows.  Fee tables grow with the order volume; they are joined
with plain equi-joins and left to adaptive execution (no broadcast hint).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions import blank_to_null, day_of_text, local_date, money, trailing_digits, trim_ws
from marginflow.functions.parse import MONEY
from marginflow.functions.rounding import round_half_away
from marginflow.operators.latest import latest_orders
from marginflow.operators.orders import REVENUE_INPUTS, revenue_columns

# Expense sources, matched case-sensitively.  Marketplace rows carry the
# marketplace order code in the document number; direct-sale rows carry the
# store order number at the end of the reference.
MARKETPLACE_SOURCES = ("shopee", "tiktokshop", "lazada")
DIRECT_SOURCES = ("facebook", "instagram", "zalo", "zalo-oa", "admin", "pos", "other", "web")
# Source of the rows that belong to no order, such as rent and wages, in lower case ("cash book").
CASH_BOOK = "sổ quỹ"
# Fee name given to rows without one ("other").
UNNAMED_FEE = "Khác"

FEE_MAP_TYPE = "map<string,decimal(18,2)>"


def expense_dedup(expense_rows: DataFrame) -> DataFrame:
    """Union of overlapping exports, one row per (date, document, raw fee name, amount).

    The first row by file name then row number is kept; source and reference
    are not part of the duplicate key.
    """
    rows = expense_rows.select(
        "file",
        "row_no",
        blank_to_null("doc_no").alias("doc_no"),
        "recorded_date",
        "fee_name",
        "source",
        "reference",
        money("amount_text").alias("amount"),
    ).where(F.col("doc_no").isNotNull())
    keys = ["recorded_date", "doc_no", "fee_name", "amount"]
    payload = F.struct("file", "row_no", "source", "reference")
    first = rows.groupBy(*keys).agg(F.min_by(payload, F.struct("file", "row_no")).alias("k"))
    return first.select(
        "k.file", "k.row_no", "doc_no", "recorded_date", "fee_name", "k.source", "k.reference", "amount"
    )


def route_expenses(deduped: DataFrame, strip_zeros: bool = False) -> DataFrame:
    """Attach join_field and join_key; rows that belong to no order get a null key.

    Reference digits keep leading zeros (``SON007`` keys ``007``) unless
    ``strip_zeros`` is set, which keys it ``7`` like the order number.
    """
    src = F.col("source")
    field = F.when(src.isin(*MARKETPLACE_SOURCES), F.lit("name")).when(
        src.isin(*DIRECT_SOURCES), F.lit("order_number")
    )
    digits = trailing_digits("reference")
    if strip_zeros:
        digits = F.regexp_replace(digits, "^0+(?=.)", "")
    key = F.when(field == "name", F.col("doc_no")).when(field == "order_number", digits)
    fee = blank_to_null("fee_name")
    return deduped.withColumns(
        {"join_field": field, "join_key": key, "fee_name": F.coalesce(fee, F.lit(UNNAMED_FEE))}
    )


def expense_key_routing(deduped: DataFrame, strip_zeros: bool = False) -> DataFrame:
    """Deduplicated expense rows routed to the order key they join on."""
    return route_expenses(deduped, strip_zeros).where(F.col("join_key").isNotNull()).select(
        "file", "row_no", "join_field", "join_key", "fee_name", "source", "amount"
    )


def fee_totals(routed: DataFrame) -> DataFrame:
    """Signed fee total per order key, with the source of its first row as channel."""
    return routed.groupBy("join_field", "join_key").agg(
        F.min_by("source", F.struct("file", "row_no")).alias("channel"),
        F.sum("amount").cast(MONEY).alias("total_fee"),
    )


def fee_by_type(routed: DataFrame) -> DataFrame:
    """Fee total per order key and fee type."""
    return routed.groupBy("join_field", "join_key", "fee_name").agg(F.sum("amount").cast(MONEY).alias("amount"))


def fee_tables(expense_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fee_totals, fee_by_type) straight from raw expense rows."""
    routed = expense_key_routing(expense_dedup(expense_rows))
    return fee_totals(routed), fee_by_type(routed)


def order_keys(orders: DataFrame) -> DataFrame:
    """Adds the two fee join keys of an order: trimmed name and plain-digit number."""
    return orders.withColumns(
        {"_name_key": trim_ws("name"), "_number_key": F.col("order_number").cast("string")}
    )


def order_key_rows(orders: DataFrame, *columns: str | Column) -> DataFrame:
    """Two rows per order, one for each fee key: ``columns``, ``join_field`` and ``join_key`` (null if it has none)."""
    keys = F.array(
        F.struct(F.lit("name").alias("join_field"), F.col("_name_key").alias("join_key")),
        F.struct(F.lit("order_number").alias("join_field"), F.col("_number_key").alias("join_key")),
    )
    rows = order_keys(orders).select(*columns, F.explode(keys).alias("_k"))
    return rows.select("*", "_k.join_field", "_k.join_key").drop("_k")


def order_fee_columns(keys: DataFrame, fee_totals: DataFrame) -> DataFrame:
    """(id, name_fee, number_fee, total_fee, has_fee_data) from orders' two fee keys.

    One equi-join against the per-key totals and a regrouping by id replace two separate lookups.
    """
    hits = order_key_rows(keys, "id").join(
        fee_totals.select("join_field", "join_key", "total_fee"), ["join_field", "join_key"], "left"
    )
    found = F.col("total_fee").isNotNull()
    per = hits.groupBy("id").agg(
        F.sum(F.when(F.col("join_field") == "name", F.col("total_fee"))).cast(MONEY).alias("name_fee"),
        F.sum(F.when(F.col("join_field") == "order_number", F.col("total_fee"))).cast(MONEY).alias("number_fee"),
        F.max(found).alias("has_fee_data"),
    )
    zero = F.lit(0).cast(MONEY)
    return per.withColumn(
        "total_fee", (F.coalesce(F.col("name_fee"), zero) + F.coalesce(F.col("number_fee"), zero)).cast(MONEY)
    )


def with_recorded_revenue(orders: DataFrame) -> DataFrame:
    """Fee-backed revenue: the order's revenue when any fee matched, else 0."""
    zero = F.lit(0).cast(MONEY)
    hit = F.col("has_fee_data")
    return orders.withColumns(
        {
            "revenue_recorded": F.when(hit, F.col("net_revenue")).otherwise(zero).cast(MONEY),
            "revenue_recorded_before_refunds": F.when(hit, F.col("item_revenue") - F.col("discount"))
            .otherwise(zero)
            .cast(MONEY),
        }
    )


def order_fee_join(shop_orders: DataFrame, expense_rows: DataFrame) -> DataFrame:
    """Fees of each latest order through both branches, and its fee-backed revenue.

    The fee keys and the revenue come from one latest-copy reduction, whose shuffle both sides use.
    """
    totals, _ = fee_tables(expense_rows)
    header = latest_orders(shop_orders, [*REVENUE_INPUTS, "name", "order_number"])
    rev = revenue_columns()
    orders = header.select("id", rev["item_revenue"].alias("item_revenue"), rev["discount"].alias("discount"),
                           rev["net_revenue"].alias("net_revenue"))
    fee = order_fee_columns(header, totals)
    zero = F.lit(0).cast(MONEY)
    joined = orders.join(fee, "id", "left").withColumns(
        {
            "total_fee": F.coalesce(F.col("total_fee"), zero),
            "has_fee_data": F.coalesce(F.col("has_fee_data"), F.lit(False)),
        }
    )
    out = with_recorded_revenue(joined)
    return out.select(
        "id", F.col("name_fee").cast(MONEY), F.col("number_fee").cast(MONEY), "total_fee", "has_fee_data",
        "revenue_recorded", "revenue_recorded_before_refunds",
    )


def fee_breakdown_by_id(orders: DataFrame, by_type: DataFrame) -> DataFrame:
    """(id, fee_breakdown) for orders that match any fee, both branches summed per fee name."""
    keyed = order_keys(orders).select(
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("name").alias("join_field"), F.col("_name_key").alias("join_key")),
                F.struct(F.lit("order_number").alias("join_field"), F.col("_number_key").alias("join_key")),
            )
        ).alias("k"),
    ).select("id", "k.join_field", "k.join_key").where(F.col("join_key").isNotNull())
    per_name = keyed.join(by_type, ["join_field", "join_key"]).groupBy("id", "fee_name").agg(
        F.sum("amount").cast(MONEY).alias("amount")
    )
    return per_name.groupBy("id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("fee_name", "amount")))).alias("fee_breakdown")
    )


def empty_fee_map() -> F.Column:
    return F.create_map().cast(FEE_MAP_TYPE)


def order_fee_breakdown(shop_orders: DataFrame, expense_rows: DataFrame) -> DataFrame:
    """Per latest order, fee amounts by fee name as a map; empty when nothing matches."""
    _, by_type = fee_tables(expense_rows)
    latest = latest_orders(shop_orders, ["name", "order_number"])
    maps = fee_breakdown_by_id(latest, by_type)
    return latest.select("id").join(maps, "id", "left").select(
        "id", F.coalesce(F.col("fee_breakdown"), empty_fee_map()).alias("fee_breakdown")
    )


def fee_join_coverage(shop_orders: DataFrame, expense_rows: DataFrame) -> DataFrame:
    """Share of distinct fee keys that find an order: per branch and overall."""
    return fee_key_coverage(latest_orders(shop_orders, ["name", "order_number"]), fee_tables(expense_rows)[0])


def fee_key_coverage(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """``fee_join_coverage`` from the latest orders' name and order_number, and the fee totals."""
    keys = order_keys(orders).select(
        F.explode(
            F.array(
                F.struct(F.lit("name").alias("join_field"), F.col("_name_key").alias("join_key")),
                F.struct(F.lit("order_number").alias("join_field"), F.col("_number_key").alias("join_key")),
            )
        ).alias("k")
    ).select("k.join_field", "k.join_key").where(F.col("join_key").isNotNull()).distinct()
    flagged = totals.select("join_field", "join_key").join(
        keys.withColumn("_hit", F.lit(True)), ["join_field", "join_key"], "left"
    )
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    is_name = F.col("join_field") == "name"
    is_num = F.col("join_field") == "order_number"
    counts = flagged.agg(
        F.count_if(is_name).alias("name_total"),
        F.count_if(is_name & hit).alias("name_matched"),
        F.count_if(is_num).alias("order_number_total"),
        F.count_if(is_num & hit).alias("order_number_matched"),
    )
    rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("name").alias("branch"), F.col("name_total").alias("total"),
                         F.col("name_matched").alias("matched")),
                F.struct(F.lit("order_number").alias("branch"), F.col("order_number_total").alias("total"),
                         F.col("order_number_matched").alias("matched")),
                F.struct(F.lit("overall").alias("branch"),
                         (F.col("name_total") + F.col("order_number_total")).alias("total"),
                         (F.col("name_matched") + F.col("order_number_matched")).alias("matched")),
            )
        ).alias("r")
    ).select("r.branch", F.col("r.total").cast("bigint").alias("total"), F.col("r.matched").cast("bigint").alias("matched"))
    rate = F.when(F.col("total") > 0, round_half_away(F.lit(100.0) * F.col("matched") / F.col("total"), 1))
    return rows.withColumn("match_rate", rate)


def _smallest(keys: DataFrame, side: str, n: int) -> DataFrame:
    # Top-n after a distinct: each partition keeps its n smallest before the
    # final merge, and the ranking window only ever sees n rows.
    top = keys.where(F.col("key").isNotNull()).distinct().orderBy("key").limit(n)
    return top.select(
        F.lit(side).alias("side"),
        F.row_number().over(Window.orderBy("key")).cast("int").alias("rank"),
        "key",
    )


def join_key_samples(shop_orders: DataFrame, expense_rows: DataFrame, n: int = 15) -> DataFrame:
    """The n smallest distinct keys on each side of the fee join, for eyeballing formats."""
    return fee_key_samples(latest_orders(shop_orders, ["name", "order_number"]), fee_tables(expense_rows)[0], n)


def fee_key_samples(orders: DataFrame, totals: DataFrame, n: int = 15) -> DataFrame:
    """``join_key_samples`` from the latest orders' name and order_number, and the fee totals."""
    latest = order_keys(orders)
    sides = [
        ("order_name", latest.select(F.col("_name_key").alias("key"))),
        ("order_number", latest.select(F.col("_number_key").alias("key"))),
        ("fee_name_key", totals.where(F.col("join_field") == "name").select(F.col("join_key").alias("key"))),
        ("fee_number_key",
         totals.where(F.col("join_field") == "order_number").select(F.col("join_key").alias("key"))),
    ]
    out = None
    for side, keys in sides:
        part = _smallest(keys, side, n)
        out = part if out is None else out.unionByName(part)
    return out


def settlement_gaps(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Orders without any fee, and fee keys without an order.

    ``orders`` holds id, name, order_number and what is reported of an order: status, channel, shop_page,
    date, amount.  A fee key whose digits only differ from an order number by leading zeros is listed as
    ``fee_zero_padded`` with that order (the smallest id of several).
    """
    fee = order_fee_columns(orders.select("id", "name", "order_number"), totals)
    about = ["status", "channel", "shop_page", "date", "amount"]
    unpaid = orders.join(fee.where("has_fee_data"), "id", "left_anti").select(
        F.lit("order_without_fee").alias("kind"), "id", F.lit(None).cast("string").alias("join_field"),
        F.lit(None).cast("string").alias("join_key"), *about,
    )
    known = order_key_rows(orders).where(F.col("join_key").isNotNull()).distinct()
    orphans = totals.join(known, ["join_field", "join_key"], "left_anti").withColumn(
        "order_number", F.when(F.col("join_field") == "order_number", F.col("join_key").try_cast("bigint"))
    )
    numbers = orders.where(F.col("order_number").isNotNull()).groupBy("order_number").agg(F.min("id").alias("id"))
    kind = F.when(F.col("id").isNotNull(), F.lit("fee_zero_padded")).otherwise(F.lit("fee_without_order"))
    stray = orphans.join(numbers, "order_number", "left").select(
        kind.alias("kind"), "id", "join_field", "join_key", F.lit(None).cast("string").alias("status"), "channel",
        F.lit(None).cast("string").alias("shop_page"), F.lit(None).cast("date").alias("date"), F.col("total_fee").alias("amount"),
    )
    return unpaid.unionByName(stray)


# Days after the sale at which the development of fees is read.
FEE_AGES = (0, 3, 5, 7, 10, 14, 30, 60)


def fee_development(shop_orders: DataFrame, expense_rows: DataFrame, ages: tuple[int, ...] = FEE_AGES) -> DataFrame:
    """Share of final fees recorded within some days of the sale, per month of sale and channel.

    Fees are summed per key and day before they meet the orders.  ``observed`` tells whether the exports
    reach far enough for the whole month to be that old.
    """
    routed = route_expenses(expense_dedup(expense_rows)).where(F.col("join_key").isNotNull()).select(
        "join_field", "join_key", day_of_text("recorded_date").alias("day"), "amount"
    )
    per_day = routed.groupBy("join_field", "join_key", "day").agg(F.sum("amount").alias("amount"))
    placed = latest_orders(shop_orders, ["name", "order_number", "created_on", "source_name"]).withColumn("date", local_date("created_on"))
    keys = order_key_rows(placed.where(F.col("date").isNotNull()), "id", "date", F.col("source_name").alias("channel"))
    known = [F.sum(F.when(F.col("day") <= F.date_add("date", n), F.col("amount"))).alias(f"known_{n}") for n in ages]
    per_order = keys.join(per_day, ["join_field", "join_key"]).groupBy("id", F.trunc("date", "month").alias("order_month"), "channel").agg(
        F.sum("amount").alias("final_fee"), *known
    )
    per_month = per_order.groupBy("order_month", "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("final_fee").cast(MONEY).alias("final_fee"),
        *[F.sum(f"known_{n}").alias(f"known_{n}") for n in ages],
    )
    zero = F.lit(0).cast(MONEY)
    each = F.array(*[
        F.struct(F.lit(n).alias("age_days"), F.coalesce(F.col(f"known_{n}").cast(MONEY), zero).alias("known_fee")) for n in ages
    ])
    rows = per_month.select("order_month", "channel", F.explode(each).alias("a"), "orders", "final_fee")
    latest = routed.agg(F.max("day")).first()[0]
    reached = F.date_add(F.last_day("order_month"), F.col("a.age_days")) <= F.lit(latest).cast("date")
    share = F.lit(100.0) * F.col("a.known_fee").cast("double") / F.col("final_fee").cast("double")
    return rows.select(
        "order_month", "channel", "a.age_days", "orders", "a.known_fee", "final_fee",
        F.when(F.col("final_fee") != 0, share).alias("known_pct"), F.coalesce(reached, F.lit(False)).alias("observed"),
    )
