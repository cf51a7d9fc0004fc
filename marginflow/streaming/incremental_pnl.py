"""Incremental daily profit and loss from order and ad arrivals.

Three partitioned state tables are kept:

* orders, by creation month (latest copy per id);
* ad-days, by month (latest pull per ad and day);
* daily contributions, by month of the day: for every order, the rows it adds
  to the daily sales part (its sales on the order date, each refund on its own
  date), keyed by order id.

An order batch merges into the order table, recomputes facts (cost of goods,
fees, refunds) for the changed orders only, read from the partitions that
hold them, and replaces those orders' contributions.  The affected dates are
every date the changed orders touched before or after the change; an ad batch
affects the dates of its pulls.  Publishing reads only the affected months of
contributions and ad-days, recomputes those dates whole (spend attribution
couples the shops of a day, so a date is never patched piecemeal), keeps the
other dates' rows, and writes a new table version.  The result equals a batch
run of ``daily_pnl`` over the same state.

Fees, costs, variants and marketplace spend arrive as whole tables.  Each run compares them with those of
the run before, by key, and follows the keys that changed: a fee to the orders with its document or
number, a cost or a variant's new SKU to the orders that sold it, spend to its day.  Those orders and
days are then recomputed like changed orders.  The new tables replace the stored ones last, so a run that
was cut short finds the same changes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.operators import ads, reports
from marginflow.operators.attribution import spend_inputs
from marginflow.operators.fees import order_key_rows
from marginflow.sources.schemas import AD_INSIGHT_DDL, ORDER_DDL, struct_of
from marginflow.streaming import state
from marginflow.streaming.feeds import ad_day_state, file_stream, order_state, run_available
from marginflow.streaming.partitioned import PartitionedState
from marginflow.streaming.upsert import typed_ad_days

DAILY_DDL = (
    "date DATE, channel STRING, shop_page STRING, orders BIGINT, gross_revenue DECIMAL(18,2), "
    "total_fee DECIMAL(18,2), revenue_recorded DECIMAL(18,2), net_revenue DECIMAL(18,2), cogs DOUBLE, "
    "ads_spend DOUBLE, gross_margin_amount DOUBLE, gross_margin_pct DOUBLE"
)
CONTRIB_DDL = (
    "id BIGINT, date DATE, channel STRING, shop_page STRING, orders BIGINT, gross_revenue DECIMAL(18,2), "
    "cogs DECIMAL(18,2), total_fee DECIMAL(18,2), revenue_recorded DECIMAL(18,2)"
)


# Tables that arrive whole, with their keys.
INPUT_KEYS = {
    "variants": ["variant_id"], "costs": ["sku"], "fee_totals": ["join_field", "join_key"], "marketplace_daily": ["date"],
}
# Versions of the contributions that one order batch leaves free for later changes of the other inputs.
VERSIONS_PER_BATCH = 100_000


def changed_keys(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with rows that only one of two versions of a table has; nulls are equal."""
    sides = old.withColumn("_side", F.lit(-1)).unionByName(new.withColumn("_side", F.lit(1)))
    return sides.groupBy(*new.columns).agg(F.sum("_side").alias("_left")).where("_left <> 0").select(*keys).distinct()


def _month(c: Column) -> Column:
    return F.coalesce(F.date_format(c, "yyyy-MM"), F.lit("none"))


class DailyPnlRefresher:
    """Inputs that arrive whole and state locations of one incremental daily report."""

    def __init__(self, spark: SparkSession, root: str, variants: DataFrame, costs: DataFrame,
                 fee_totals: DataFrame, marketplace_daily: DataFrame, pins: dict | None = None):
        self.spark = spark
        self.orders = order_state(spark, f"{root}/orders")
        self.ad_days = ad_day_state(spark, f"{root}/ad_days")
        self.contrib = PartitionedState(spark, f"{root}/contributions", struct_of(CONTRIB_DDL), ["id", "date"],
                                        "id", _month(F.col("date")))
        self.daily_root = f"{root}/daily_pnl"
        # The inputs are written once per run, so that each micro-batch reads them instead of recomputing them.
        self.inputs_root = f"{root}/static"
        applied = state.newest_version(spark, f"{self.inputs_root}/applied")
        self.run_no = 0 if applied is None else applied + 1
        self.variants = self._pin(variants, "variants")
        self.costs = self._pin(costs, "costs")
        self.fee_totals = self._pin(fee_totals, "fee_totals")
        self.marketplace_daily = self._pin(marketplace_daily, "marketplace_daily")
        self.pins = pins

    def _pin(self, df: DataFrame, name: str) -> DataFrame:
        return self.spark.read.parquet(state.write_version(df, f"{self.inputs_root}/{name}", self.run_no))

    def _changed(self, name: str) -> DataFrame:
        new = getattr(self, name)
        return changed_keys(state.read_before(self.spark, f"{self.inputs_root}/{name}", self.run_no, new.schema), new, INPUT_KEYS[name])

    def orders_behind_changes(self) -> DataFrame:
        """Ids of stored orders whose fees, costs or SKUs are not those of the run before."""
        orders = self.orders.current()
        by_fee = order_key_rows(orders, "id").join(self._changed("fee_totals"), ["join_field", "join_key"], "left_semi").select("id")
        recosted = self.variants.join(self._changed("costs"), "sku", "left_semi").select("variant_id")
        variants = recosted.unionByName(self._changed("variants")).distinct()
        sold = orders.select("id", F.explode("line_items.variant_id").alias("variant_id"))
        return by_fee.unionByName(sold.join(variants, "variant_id", "left_semi").select("id")).distinct()

    def follow_inputs(self) -> None:
        """Bring the days up to date that changed fees, costs, variants or marketplace spend touch."""
        if self.run_no:
            orders = self.orders.current()
            computed = reports.daily_contributions(self._facts(orders.join(self.orders_behind_changes(), "id", "left_semi")))
            version = (state.newest_version(self.spark, self.contrib.manifests) or 0) + 1
            _, _, new_rows = self.contrib.replace(computed, version, ["id"])
            dates = new_rows.select(F.col("date").alias("d")).unionByName(self._changed("marketplace_daily").select(F.col("date").alias("d"))).distinct()
            if not dates.isEmpty():
                self.publish(dates)
        state.write_version(self.spark.range(1), f"{self.inputs_root}/applied", self.run_no)

    def _facts(self, orders: DataFrame) -> DataFrame:
        return reports.order_facts(orders, self.variants, self.costs, self.fee_totals)

    def _next_seq(self) -> int:
        newest = state.newest_version(self.spark, self.daily_root)
        return 0 if newest is None else newest + 1

    def publish(self, dates: DataFrame | None) -> None:
        """Recompute the given dates (all when None) and publish a new daily version."""
        schema = struct_of(DAILY_DDL)
        seq = self._next_seq()
        if dates is None:
            rows, ad_rows, market = self.contrib.current(), self.ad_days.current(), self.marketplace_daily
        else:
            # The affected dates of one batch are a set of calendar days: bounded, read to pick partitions.
            months = [r.m for r in dates.select(_month(F.col("d")).alias("m")).distinct().collect()]
            d = F.broadcast(dates.distinct())

            def in_d(df: DataFrame) -> DataFrame:
                return df.join(d, df["date"].eqNullSafe(d["d"]), "left_semi")

            rows = in_d(self.contrib.read_parts(months))
            ad_rows = in_d(self.ad_days.read_parts(months))
            market = in_d(self.marketplace_daily)
        sales = reports.total_contributions(rows)
        inputs = spend_inputs(ads.ad_spend_daily_by_channel(ad_rows), market)
        fresh = reports.daily_from_sales(sales, inputs, self.pins)
        if dates is None:
            table = fresh
        else:
            old = state.read_before(self.spark, self.daily_root, seq, schema)
            d = F.broadcast(dates.distinct())
            kept = old.join(d, old["date"].eqNullSafe(d["d"]), "left_anti")
            table = kept.unionByName(fresh.select(*kept.columns))
        state.write_version(table.select(*schema.fieldNames()), self.daily_root, seq)

    def on_orders(self, batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("id").isNotNull())
        _, after, arrived = self.orders.merge(fresh, batch_id)
        ids = arrived.select("id")
        computed = reports.daily_contributions(self._facts(after.join(ids, "id", "left_semi")))
        before, _, new_rows = self.contrib.replace(computed, (batch_id + 1) * VERSIONS_PER_BATCH, ["id"])
        old_dates = before.join(ids, "id", "left_semi").select(F.col("date").alias("d"))
        dates = old_dates.unionByName(new_rows.select(F.col("date").alias("d"))).distinct()
        self.publish(dates)

    def on_ads(self, batch: DataFrame, batch_id: int) -> None:
        _, _, arrived = self.ad_days.merge(typed_ad_days(batch), batch_id)
        self.publish(arrived.select(F.col("date").alias("d")).distinct())

    def current(self) -> DataFrame:
        return state.read_current(self.spark, self.daily_root, struct_of(DAILY_DDL))

    def run(self, order_landing: str, ad_landing: str, checkpoint_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
        if state.newest_version(self.spark, self.daily_root) is None:
            self.publish(None)
        self.follow_inputs()
        run_available(file_stream(self.spark, order_landing, ORDER_DDL, max_files_per_trigger),
                      f"{checkpoint_root}/orders", self.on_orders)
        run_available(file_stream(self.spark, ad_landing, AD_INSIGHT_DDL, max_files_per_trigger),
                      f"{checkpoint_root}/ads", self.on_ads)
        return self.current()
