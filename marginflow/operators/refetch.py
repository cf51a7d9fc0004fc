"""What a refetch window would miss: late changes of orders and late restatements of ad figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.functions import wall_clock_date
from marginflow.functions.parse import MONEY
from marginflow.operators.ads import ad_insights_ingest
from marginflow.operators.orders import revenue_columns

ORDER_WINDOWS = (7, 14, 30, 60, 90)
AD_WINDOWS = (1, 3, 7, 14, 30)


def replay(copies: DataFrame, feed: str, keys: list[str], start: Column, watched: list[str], windows: tuple[int, ...]) -> DataFrame:
    """One row per window: records, those whose kept copy differs from the final one, and both amounts.

    Under a window, copies fetched later than that many days after ``start`` are missed, but a record's
    first copy never is.  All windows are replayed in one aggregation, partial before the shuffle.
    """
    facts = copies.select(*keys, "fetched_at", F.struct(*watched).alias("copy"), F.date_diff(F.to_date("fetched_at"), start).alias("age"))
    seen = [
        F.max_by("copy", F.when(F.col("age").isNull() | (F.col("age") <= days), F.col("fetched_at"))).alias(f"kept_{days}") for days in windows
    ]
    records = facts.groupBy(*keys).agg(F.min_by("copy", "fetched_at").alias("first"), F.max_by("copy", "fetched_at").alias("final"), *seen)
    each = F.array(*[
        F.struct(F.lit(days).alias("window_days"), F.coalesce(f"kept_{days}", "first").alias("kept")) for days in windows
    ])
    rows = records.select("final", F.explode(each).alias("w")).select("w.window_days", "w.kept", "final")
    return rows.groupBy(F.lit(feed).alias("feed"), "window_days").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("kept").eqNullSafe(F.col("final"))).alias("stale"),
        F.sum("kept.amount").cast(MONEY).alias("kept_amount"), F.sum("final.amount").cast(MONEY).alias("final_amount"),
    )


def refetch_window_audit(shop_orders: DataFrame, ad_insights: DataFrame) -> DataFrame:
    """Both feeds replayed under windows of several lengths, to check the defaults of 60 and 3 days."""
    orders = shop_orders.select(
        "id", "fetched_at", "created_on", "status", "financial_status", "cancelled_on", revenue_columns()["refund_value"].alias("amount")
    )
    pulls = ad_insights_ingest(ad_insights).where(F.col("date").isNotNull()).withColumn("amount", F.col("spend"))
    watched = ["amount", "status", "financial_status", "cancelled_on"]
    return replay(orders, "orders", ["id"], wall_clock_date("created_on"), watched, ORDER_WINDOWS).unionByName(
        replay(pulls, "ads", ["ad_id", "date"], F.col("date"), ["amount"], AD_WINDOWS)
    )
