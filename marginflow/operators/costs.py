"""Catalogue and cost dimensions: variant SKUs, listed costs, bundles, overrides, COGS.

The dimensions are small next to the order fact table.  Joins against them
are plain equi-joins; adaptive execution turns them into broadcast joins when
their measured size is under the broadcast threshold and keeps a sort-merge
join (with skew splitting) when it is not, so no size is assumed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions import blank_to_null, local_date, money, quantity, trim_ws
from marginflow.functions.parse import MONEY, QTY
from marginflow.operators.latest import latest_orders

# Value of the origin column, in priority order.
ORIGIN_PRIORITY = {"override": 3, "bundle": 2, "listed": 1}


def variant_sku_dim(catalog_products: DataFrame) -> DataFrame:
    """variant_id -> SKU as given; the last listing (seq, then position) wins."""
    exploded = catalog_products.select("seq", F.posexplode("variants").alias("pos", "v"))
    return (
        exploded.where(F.col("v.id").isNotNull())
        .groupBy(F.col("v.id").alias("variant_id"))
        .agg(F.max_by(F.coalesce(F.col("v.sku"), F.lit("")), F.struct("seq", "pos")).alias("sku"))
    )


def cost_text_value(c) -> F.Column:
    """Listed cost text: keep digits, '.' and '-', read as decimal; else 0."""
    cleaned = F.regexp_replace(c, r"[^0-9.\-]", "")
    return F.coalesce(cleaned.try_cast(MONEY), F.lit(0).cast(MONEY))


def _export_order(prefer: str):
    if prefer not in ("newest", "oldest"):
        raise ValueError("prefer must be 'newest' or 'oldest'")
    sign = 1 if prefer == "newest" else -1
    return sign


def sku_cost_table(cost_sheet_rows: DataFrame, prefer: str = "newest") -> DataFrame:
    """Listed unit cost per SKU: newest export (``prefer="oldest"``: oldest), then last row within it."""
    rows = cost_sheet_rows.select(
        blank_to_null("sku").alias("sku"),
        cost_text_value(F.col("cost_text")).alias("unit_cost"),
        F.struct("file_mtime", "file", "row_no").alias("_order"),
        F.struct(F.unix_micros(F.col("file_mtime").cast("timestamp")) * -1, "row_no").alias("_order_oldest"),
    ).where(F.col("sku").isNotNull())
    key = "_order" if _export_order(prefer) == 1 else "_order_oldest"
    return rows.groupBy("sku").agg(F.max_by("unit_cost", key).alias("unit_cost"))


def bundle_bom(combo_sheet_rows: DataFrame, prefer: str = "newest") -> DataFrame:
    """Bill of materials per bundle from sheets that name a bundle on one row only.

    Within each (file, alias) group ordered by row number the bundle SKU and
    name are filled forward, then backward.  The newest file defining a
    bundle wins whole; a component listed twice has its quantities summed.
    """
    rows = combo_sheet_rows.select(
        "file",
        "file_mtime",
        "row_no",
        blank_to_null("alias").alias("alias"),
        blank_to_null("bundle_sku").alias("bundle_sku"),
        blank_to_null("bundle_name").alias("bundle_name"),
        blank_to_null("component_sku").alias("component_sku"),
        quantity("qty_text").alias("qty"),
    )
    group = Window.partitionBy("file", "alias").orderBy("row_no")
    before = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = group.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def fill(c: str):
        return F.coalesce(F.last(c, ignorenulls=True).over(before), F.first(c, ignorenulls=True).over(after))

    filled = rows.withColumns({"bundle_sku": fill("bundle_sku"), "bundle_name": fill("bundle_name")}).where(
        F.col("bundle_sku").isNotNull() & F.col("component_sku").isNotNull()
    )
    per_bundle = Window.partitionBy("bundle_sku")
    pick = F.max if _export_order(prefer) == 1 else F.min
    chosen = (
        filled.withColumn("_file_key", F.struct("file_mtime", "file"))
        .withColumn("_chosen", pick("_file_key").over(per_bundle))
        .where(F.col("_file_key") == F.col("_chosen"))
    )
    return chosen.groupBy("bundle_sku", "component_sku").agg(
        F.max("bundle_name").alias("bundle_name"), F.sum("qty").cast(QTY).alias("qty")
    ).select("bundle_sku", "component_sku", "bundle_name", "qty")


def bundle_cost_rollup(bom: DataFrame, listed: DataFrame) -> DataFrame:
    """One-level bundle cost: components' listed cost times quantity; unknown costs 0."""
    joined = bom.join(listed.withColumnRenamed("sku", "component_sku"), "component_sku", "left")
    line_cost = F.coalesce(F.col("unit_cost"), F.lit(0)) * F.col("qty")
    return joined.groupBy("bundle_sku").agg(F.sum(line_cost).cast(QTY).alias("unit_cost"))


def cost_overrides_table(cost_overrides: DataFrame) -> DataFrame:
    """Manual overrides: trimmed SKU, cost text read as decimal (junk 0), last row wins."""
    rows = cost_overrides.select(
        blank_to_null("sku").alias("sku"),
        F.coalesce(trim_ws("gia_von").try_cast(QTY), F.lit(0).cast(QTY)).alias("unit_cost"),
        "row_no",
    ).where(F.col("sku").isNotNull())
    return rows.groupBy("sku").agg(F.max_by("unit_cost", "row_no").alias("unit_cost"))


def effective_cost(listed: DataFrame, bundle_costs: DataFrame, overrides: DataFrame) -> DataFrame:
    """Override, else bundle rollup, else listed cost; ``origin`` names the winner."""
    def tagged(df: DataFrame, origin: str) -> DataFrame:
        return df.select(
            "sku",
            F.col("unit_cost").cast(QTY).alias("unit_cost"),
            F.lit(origin).alias("origin"),
            F.lit(ORIGIN_PRIORITY[origin]).alias("_prio"),
        )

    candidates = (
        tagged(overrides, "override")
        .unionByName(tagged(bundle_costs.withColumnRenamed("bundle_sku", "sku"), "bundle"))
        .unionByName(tagged(listed, "listed"))
    )
    best = candidates.groupBy("sku").agg(F.max_by(F.struct("unit_cost", "origin"), "_prio").alias("b"))
    return best.select("sku", "b.unit_cost", "b.origin")


def cost_map(cost_sheet_rows: DataFrame, combo_sheet_rows: DataFrame, cost_overrides: DataFrame) -> DataFrame:
    """Effective unit cost per SKU straight from the raw sheets."""
    listed = sku_cost_table(cost_sheet_rows)
    bom = bundle_bom(combo_sheet_rows)
    return effective_cost(listed, bundle_cost_rollup(bom, listed), cost_overrides_table(cost_overrides))


def order_line_costs(orders: DataFrame, variants: DataFrame, costs: DataFrame) -> DataFrame:
    """Per order id, the summed unit cost times quantity of its lines (0 when none match)."""
    lines = orders.select("id", F.explode_outer("line_items").alias("li")).select(
        "id", F.col("li.variant_id").alias("variant_id"), F.col("li.quantity").alias("quantity")
    )
    priced = lines.join(variants, "variant_id", "left").join(costs.select("sku", "unit_cost"), "sku", "left")
    line_cost = F.coalesce(F.col("unit_cost") * F.col("quantity"), F.lit(0))
    return priced.groupBy("id").agg(F.sum(line_cost).cast(QTY).alias("cogs"))


def order_cogs(
    shop_orders: DataFrame,
    catalog_products: DataFrame,
    cost_sheet_rows: DataFrame,
    combo_sheet_rows: DataFrame,
    cost_overrides: DataFrame,
) -> DataFrame:
    """Cost of goods per latest order through variant SKUs and effective costs."""
    latest = latest_orders(shop_orders, ["line_items"])
    costs = cost_map(cost_sheet_rows, combo_sheet_rows, cost_overrides)
    return order_line_costs(latest, variant_sku_dim(catalog_products), costs)


def cost_gap_report(orders: DataFrame, variants: DataFrame, costs: DataFrame) -> DataFrame:
    """SKUs sold without a usable unit cost, each with the first reason that applies.

    ``cost_sku`` is the SKU under which a cost is listed if only case or outer white space differ.
    """
    lines = orders.select("id", F.explode("line_items").alias("li")).select(
        "id", F.col("li.variant_id").alias("variant_id"), F.coalesce("li.quantity", F.lit(0)).alias("quantity"), money(F.col("li.price")).alias("price")
    )
    # Lines are summed per order and variant before the lookups, which then see far fewer rows.
    sold = lines.groupBy("id", "variant_id").agg(F.sum("quantity").alias("quantity"), F.sum(F.col("price") * F.col("quantity")).alias("revenue"))
    spelled = F.lower(trim_ws("sku"))
    priced = costs.where("unit_cost <> 0").groupBy(spelled.alias("_spelled")).agg(F.min("sku").alias("cost_sku"))
    found = (
        sold.join(variants.withColumn("_known", F.lit(True)), "variant_id", "left").join(costs.select("sku", "unit_cost"), "sku", "left")
        .where(F.col("unit_cost").isNull() | (F.col("unit_cost") == 0)).withColumn("_spelled", spelled).join(priced, "_spelled", "left")
    )
    reason = (
        F.when(F.col("_known").isNull(), "unknown_variant").when(trim_ws("sku") == "", "blank_sku")
        .when(F.col("unit_cost") == 0, "zero_cost").when(F.col("cost_sku").isNotNull(), "spelling").otherwise("not_listed")
    )
    per_order = found.groupBy(reason.alias("reason"), F.coalesce("sku", F.lit("")).alias("sku"), "id").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"), F.first("cost_sku").alias("cost_sku")
    )
    return per_order.groupBy("reason", "sku").agg(
        F.count("id").alias("orders"), F.sum("quantity").cast("bigint").alias("quantity"), F.sum("revenue").cast("double").alias("revenue"),
        F.first(F.when(F.col("reason") == "spelling", F.col("cost_sku"))).alias("cost_sku"),
    )


def listed_cost_history(cost_sheet_rows: DataFrame, offset_hours: int = 7) -> DataFrame:
    """(sku, history): its listed costs in the order of the exports, each with the day from which it holds.

    A history has one entry per export at most.
    """
    rows = cost_sheet_rows.select(
        blank_to_null("sku").alias("sku"), "file_mtime", "file", "row_no", cost_text_value(F.col("cost_text")).cast(QTY).alias("unit_cost")
    ).where(F.col("sku").isNotNull())
    per_file = rows.groupBy("sku", "file_mtime", "file").agg(F.max_by("unit_cost", "row_no").alias("unit_cost"))
    since = F.to_date(F.col("file_mtime").cast("timestamp_ntz") + F.expr(f"INTERVAL {int(offset_hours)} HOURS"))
    entry = F.struct("file_mtime", "file", since.alias("since"), "unit_cost")
    return per_file.groupBy("sku").agg(F.transform(F.sort_array(F.collect_list(entry)), lambda e: F.struct(e["since"].alias("since"), e["unit_cost"].alias("unit_cost"))).alias("history"))


def cost_on(history: Column, date: Column) -> Column:
    """The last cost in force on a day, before all of them the first; the last of all without a day; 0 if never listed."""
    held = F.filter(history, lambda e: date.isNull() | (e["since"] <= date))
    return F.coalesce(F.get(held, F.size(held) - 1)["unit_cost"], F.get(history, F.lit(0))["unit_cost"], F.lit(0).cast(QTY))


def order_cogs_at_sale(orders: DataFrame, variants: DataFrame, cost_sheet_rows: DataFrame, combo_sheet_rows: DataFrame, cost_overrides: DataFrame) -> DataFrame:
    """Cost of goods per order at the unit costs of its day, beside the cost at today's; ``orders`` holds id, created_on, line_items.

    A SKU's whole cost history is one row of the lookup, so no line meets more than one row.
    """
    history = listed_cost_history(cost_sheet_rows)
    parts = bundle_bom(combo_sheet_rows).join(history.withColumnRenamed("sku", "component_sku"), "component_sku", "left").groupBy(
        F.col("bundle_sku").alias("sku")
    ).agg(F.collect_list(F.struct("qty", "history")).alias("parts"))
    fixed = cost_overrides_table(cost_overrides).withColumnRenamed("unit_cost", "fixed")
    now = cost_map(cost_sheet_rows, combo_sheet_rows, cost_overrides).select("sku", F.col("unit_cost").alias("now"))
    lookup = now.join(history, "sku", "left").join(parts, "sku", "left").join(fixed, "sku", "left")
    lines = orders.select("id", local_date("created_on").alias("day"), F.explode_outer("line_items").alias("li")).select(
        "id", "day", F.col("li.variant_id").alias("variant_id"), F.col("li.quantity").alias("quantity")
    )
    day = F.col("day")
    bundle = F.aggregate("parts", F.lit(0).cast("decimal(38,4)"), lambda total, p: (total + p["qty"] * cost_on(p["history"], day)).cast("decimal(38,4)")).cast(QTY)
    then = F.coalesce("fixed", bundle, cost_on(F.col("history"), day))
    priced = lines.join(variants, "variant_id", "left").join(lookup, "sku", "left")
    totals = {name: F.sum(F.coalesce(unit * F.col("quantity"), F.lit(0))).cast(QTY).alias(name) for name, unit in (("cogs_at_sale", then), ("cogs_now", F.col("now")))}
    return priced.groupBy("id").agg(F.first("day").alias("date"), *totals.values())
