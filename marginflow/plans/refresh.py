"""Incremental jobs: keep stored tables current from the landed tables, read as streams.

Every job takes ``(spark, root)`` and returns the current table.  ``state_dir``
holds a job's state and checkpoint; a call with the folder of an earlier call
processes only the files that landed since.  Without one, the job starts a
new folder under the session's work folder and processes everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.operators import fees, marketplace, reports
from marginflow.operators.ads import INSIGHT_COLUMNS
from marginflow.plans import jobs
from marginflow.session import run_dir
from marginflow.sources.schemas import ORDER_TOP_LEVEL
from marginflow.sources.tables import Tables, stream_path
from marginflow.streaming import feeds, state, upsert
from marginflow.streaming.incremental_pnl import DailyPnlRefresher

# Rows fetched from here on are the fresh batch of the two upserts.
UPSERT_CUTOFF = dt.datetime(2026, 3, 1)
REFETCH_DAYS = 60
# Files that arrive from here on count as late, by the column that tells when they did.
LATE_INPUTS_CUTOFF = dt.datetime(2026, 5, 20)
ARRIVES_LATE = {
    "expense_rows": "file_mtime", "cost_sheet_rows": "file_mtime", "combo_sheet_rows": "file_mtime", "ad_export_files": "modified_at",
}


def _split_at(rows: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    at = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    return rows.where(F.col("fetched_at") < at), rows.where(F.col("fetched_at") >= at)


def order_upsert(spark: SparkSession, root: str, cutoff: dt.datetime = UPSERT_CUTOFF,
                 lookback_days: int = REFETCH_DAYS, state_dir: str | None = None) -> DataFrame:
    """Merge the orders fetched since ``cutoff`` into those fetched before, and store the result."""
    stored, fresh = _split_at(Tables(spark, root).shop_orders, cutoff)
    merged = upsert.order_upsert(stored, fresh, cutoff.date(), lookback_days)
    path = state.write_version(merged, f"{state_dir or run_dir(spark, 'order_upsert')}/orders", 1)
    return spark.read.parquet(path).select(*ORDER_TOP_LEVEL)


def ad_restatement_upsert(spark: SparkSession, root: str, cutoff: dt.datetime = UPSERT_CUTOFF,
                          state_dir: str | None = None) -> DataFrame:
    """Let the ad pulls fetched since ``cutoff`` overwrite the ad-days known before, and store the result."""
    stored, fresh = _split_at(Tables(spark, root).ad_insights, cutoff)
    merged = upsert.ad_restatement_upsert(upsert.typed_ad_days(stored), fresh)
    path = state.write_version(merged, f"{state_dir or run_dir(spark, 'ad_upsert')}/ad_days", 1)
    return spark.read.parquet(path).select(*INSIGHT_COLUMNS)


def order_feed_stream_latest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Latest copy of every order."""
    at = state_dir or run_dir(spark, "order_feed")
    source = stream_path(root, "shop_orders")
    return feeds.order_feed_latest(spark, source, f"{at}/orders", f"{at}/checkpoint").select(*ORDER_TOP_LEVEL)


def order_history_refresh(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Latest copy of every order among those refetched within ``REFETCH_DAYS`` of their creation."""
    at = state_dir or run_dir(spark, "order_history")
    found = feeds.order_feed_latest(
        spark, stream_path(root, "shop_orders"), f"{at}/orders", f"{at}/checkpoint",
        lookback_days=REFETCH_DAYS, quarantine=f"{at}/null_ids",
    )
    return found.select(*ORDER_TOP_LEVEL)


def ad_insights_stream_latest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Latest figures of every ad and day."""
    at = state_dir or run_dir(spark, "ad_stream")
    found = feeds.ad_days_latest(spark, stream_path(root, "ad_insights"), f"{at}/ad_days", f"{at}/checkpoint")
    return found.select("ad_id", "date", "campaign_id", "channel", "spend", "impressions", "clicks", "results", "fetched_at")


def ad_insights_refresh(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Latest figures of every ad and day; spend per day, and per day and channel, is kept beside them."""
    at = state_dir or run_dir(spark, "ad_refresh")
    found = feeds.ad_days_latest(
        spark, stream_path(root, "ad_insights"), f"{at}/ad_days", f"{at}/checkpoint",
        day_root=f"{at}/day", day_channel_root=f"{at}/day_channel",
    )
    return found.select(*INSIGHT_COLUMNS)


def marketplace_ad_stream_daily(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Daily marketplace ad spend per shop from the report files that have landed."""
    at = state_dir or run_dir(spark, "marketplace_stream")
    files = feeds.report_files_latest(spark, stream_path(root, "ad_export_files"), f"{at}/files", f"{at}/checkpoint")
    return marketplace.daily_from_files(files)


def _refresh_daily(t: Tables, at: str) -> DataFrame:
    variants, cost = jobs.cost_inputs(t)
    totals, _ = fees.fee_tables(t.expense_rows)
    refresher = DailyPnlRefresher(t.spark, f"{at}/state", variants, cost, totals, jobs.marketplace_daily_table(t))
    return refresher.run(stream_path(t.folder, "shop_orders"), stream_path(t.folder, "ad_insights"), f"{at}/checkpoint")


def daily_pnl_incremental_refresh(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The daily profit and loss, recomputed only for days that new orders, ad pulls, fees, costs or ad reports touch."""
    return _refresh_daily(Tables(spark, root), state_dir or run_dir(spark, "daily_refresh"))


def daily_pnl_late_inputs(spark: SparkSession, root: str, cutoff: dt.datetime = LATE_INPUTS_CUTOFF, state_dir: str | None = None) -> DataFrame:
    """Days of the published daily report that files arriving from ``cutoff`` on change, with old and new figures.

    The report is published without those expense exports, cost sheets and marketplace reports first, and
    then refreshed with them.
    """
    at = state_dir or run_dir(spark, "late_inputs")
    t, moment = Tables(spark, root), F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    early = {name: getattr(t, name).where(F.col(arrived) < moment) for name, arrived in ARRIVES_LATE.items()}
    published = _refresh_daily(t.with_tables(**early), at)
    return reports.changed_days(published, _refresh_daily(t, at))
