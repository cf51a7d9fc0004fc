"""Multi-section plans that write their results: report export, fee load, cost map, checks.

Sections are written as UTF-8 JSON records (nulls written out) or parquet
under ``out_dir``, by default a new folder under the session's work folder.
The report export first merges what has landed into its standing state of
orders, ad-days and report files; every section reads that state, so its
lineage starts there instead of at the raw feed.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.operators import ads, bundles, costs, fees, marketplace, orders, profile, reconcile, reports
from marginflow.operators.attribution import spend_inputs
from marginflow.operators.latest import latest_orders
from marginflow.plans import jobs
from marginflow.session import run_dir
from marginflow.sources import ad_exports
from marginflow.sources.tables import Tables, stream_path
from marginflow.streaming import feeds

PNL_SECTIONS = ("channel_pnl", "daily_pnl", "product_pnl")
# Sections made of one ad source alone, and those that take spend from both.
SECTIONS_OF_SOURCE = {
    "ad_insights": ("ad_lifetime", "ad_hierarchy_rollup", "ad_spend_daily_by_channel", "ad_rule_violations", "adset_rule_violations"),
    "ad_export_files": ("marketplace_ad_daily",),
}
SPEND_SECTIONS = ("channel_pnl", "daily_pnl")
MANIFEST_SCHEMA = "section string, rows bigint, status string, error string"


def write_json(df: DataFrame, path: str, run_time=None) -> int:
    """Write ``df`` as JSON records (nulls kept, UTF-8) and return the number of records written."""
    # The run time is written as wall clock; an ISO string literal keeps it independent of the session zone.
    stamp = run_time.isoformat(sep=" ") if hasattr(run_time, "isoformat") else run_time
    out = df if run_time is None else df.withColumn("run_time", F.lit(stamp).cast("timestamp_ntz"))
    out.write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)
    return df.sparkSession.read.text(path).count()


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_inputs(spark: SparkSession, root: str, state_dir: str, out_dir: str, marketplaces: dict,
                paths: dict[str, str]) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Merge newly landed files into the state; (tables the sections share, ad source that failed -> message).

    The tables are ``orders``, ``ad_days``, ``ad_lifetime`` and ``market``.  Those of a failed ad source are
    empty, so everything else is published as if the source had no rows.  A failing order feed raises.
    """
    def feed(name: str) -> list[str]:
        return [paths.get(name) or stream_path(root, name), f"{state_dir}/{name}", f"{state_dir}/checkpoints/{name}"]

    def social(days: DataFrame, at: str = "") -> dict[str, DataFrame]:
        return {"ad_days": days, "ad_lifetime": write_parquet(ads.ad_lifetime(days), f"{out_dir}/shared/ad_lifetime{at}")}

    def market(files: DataFrame, at: str = "") -> dict[str, DataFrame]:
        return {"market": write_parquet(marketplace.daily_from_files(files, marketplaces), f"{out_dir}/shared/marketplace_ad_daily{at}")}

    sources = {
        "ad_insights": (feeds.ad_days_latest, social, feeds.AD_DAY_DDL),
        "ad_export_files": (feeds.report_files_latest, market, feeds.REPORT_FILE_DDL),
    }
    tables, failed = {"orders": feeds.order_feed_latest(spark, *feed("shop_orders"))}, {}
    for name, (load, derive, ddl) in sources.items():
        try:
            tables.update(derive(load(spark, *feed(name))))
        except Exception as exc:
            failed[name] = f"{name} can't be read: {type(exc).__name__}: {exc}"
            tables.update(derive(spark.createDataFrame([], ddl), "_empty"))
    return tables, failed


def report_sections(t: Tables, tables: dict[str, DataFrame], rules: ads.AlertRules, pins: dict | None,
                    out_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """Section name -> builder of its DataFrame; fees per order key and enriched orders are written once and shared."""
    ad_days, lifetime, market = tables["ad_days"], tables["ad_lifetime"], tables["market"]
    routed = write_parquet(fees.expense_key_routing(fees.expense_dedup(t.expense_rows)), f"{out_dir}/shared/routed_expenses")
    totals, by_type = write_parquet(fees.fee_totals(routed), f"{out_dir}/shared/fee_totals"), fees.fee_by_type(routed)
    facts = write_parquet(reports.order_facts(t.shop_orders, *jobs.cost_inputs(t), totals), f"{out_dir}/shared/enriched_orders")
    rollup = ads.ad_hierarchy_rollup(lifetime)

    def daily():
        social = ads.ad_spend_daily_by_channel(ad_days)
        return reports.daily_pnl(facts, spend_inputs(social, market), pins)

    return {
        "channel_pnl": lambda: reports.channel_pnl(
            facts, by_type, marketplace.marketplace_ad_totals(market), ads.ad_spend_by_channel(rollup), pins
        ),
        "daily_pnl": daily,
        "product_pnl": lambda: jobs.product_table(t, partial(bundles.product_pnl, keep=jobs.stored)),
        "ad_lifetime": lambda: lifetime,
        "ad_hierarchy_rollup": lambda: rollup,
        "ad_spend_daily_by_channel": lambda: ads.ad_spend_daily_by_channel(ad_days),
        "marketplace_ad_daily": lambda: market,
        "ad_rule_violations": lambda: ads.ad_rule_violations(lifetime, rules),
        "adset_rule_violations": lambda: ads.adset_rule_violations(rollup, rules),
        "fee_join_coverage": lambda: fees.fee_key_coverage(facts, totals),
        "join_key_samples": lambda: fees.fee_key_samples(facts, totals),
        "recon_net_revenue": lambda: reconcile.recon_net_revenue(t.shop_orders, t.control_totals),
    }


def scheduled_report_export(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    state_dir: str | None = None,
    run_time: dt.datetime | None = None,
    rules: ads.AlertRules = ads.AlertRules(),
    pins: dict | None = None,
    marketplaces: dict = ad_exports.DEFAULT_MARKETPLACES,
    paths: dict[str, str] | None = None,
) -> DataFrame:
    """Rebuild and publish every report section with a manifest written last.

    With the ``state_dir`` of an earlier run, only orders, ad pulls and report
    files that landed since are merged; without one the state is built anew.
    ``paths`` names the landing folders of feeds that lie outside ``root``.

    A failing optional section is recorded (status 'failed', its message in
    ``error``) and the others are still written; a failing P&L report fails
    the run.  An ad source that can't be read takes only its own sections with
    it: the reports that use its spend are published without it, as 'partial'.
    """
    run_time = run_time or dt.datetime(2026, 6, 30)
    out_dir = out_dir or run_dir(spark, "report_export")
    tables, unread = load_inputs(spark, root, state_dir or f"{out_dir}/state", out_dir, marketplaces, paths or {})
    t = Tables(spark, root).with_tables(shop_orders=tables["orders"])
    missing = {name: message for source, message in unread.items() for name in SECTIONS_OF_SOURCE[source]}
    entries = []
    for name, build in report_sections(t, tables, rules, pins, out_dir).items():
        if name in missing:
            entries.append((name, 0, "failed", missing[name]))
            continue
        try:
            rows = write_json(build(), f"{out_dir}/sections/{name}", run_time)
            partial = "; ".join(unread.values()) if name in SPEND_SECTIONS else ""
            entries.append((name, rows, "partial" if partial else "ok", partial or None))
        except Exception as exc:
            if name in PNL_SECTIONS:
                raise
            entries.append((name, 0, "failed", f"{type(exc).__name__}: {exc}"))
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    write_json(manifest, f"{out_dir}/manifest", run_time)
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{out_dir}/manifest").select("section", "rows", "status", "error")


def settlement_fee_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load expense exports into fee tables: skip files without document numbers or amounts, write totals, types, counts."""
    out_dir = out_dir or run_dir(spark, "fee_load")
    t = Tables(spark, root)
    rows = t.expense_rows
    per_file = rows.groupBy("file").agg(
        F.count(F.trim("doc_no")).alias("with_doc"), F.count("amount_text").alias("with_amount")
    )
    skipped = per_file.where((F.col("with_doc") == 0) | (F.col("with_amount") == 0)).select(
        "file", F.when(F.col("with_doc") == 0, F.lit("no_document_column")).otherwise(F.lit("no_amount_column")).alias("reason")
    )
    skipped.write.mode("overwrite").parquet(f"{out_dir}/skipped_files")
    kept = rows.join(skipped.select("file"), "file", "left_anti")
    routed = fees.expense_key_routing(fees.expense_dedup(kept))
    totals = write_parquet(fees.fee_totals(routed), f"{out_dir}/fee_totals")
    write_parquet(fees.fee_by_type(routed), f"{out_dir}/fee_by_type")
    write_parquet(profile.expense_load_counts(rows), f"{out_dir}/load_counts")
    return totals


def cost_map_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write listed costs, bill of materials, bundle costs, effective costs and load counts."""
    out_dir = out_dir or run_dir(spark, "cost_map")
    t = Tables(spark, root)
    listed = write_parquet(costs.sku_cost_table(t.cost_sheet_rows), f"{out_dir}/listed_cost")
    bom = write_parquet(costs.bundle_bom(t.combo_sheet_rows), f"{out_dir}/bundle_bom")
    rollup = write_parquet(costs.bundle_cost_rollup(bom, listed), f"{out_dir}/bundle_cost")
    eff = costs.effective_cost(listed, rollup, costs.cost_overrides_table(t.cost_overrides))
    out = write_parquet(eff, f"{out_dir}/effective_cost")
    write_parquet(profile.cost_load_counts(t.cost_sheet_rows, t.combo_sheet_rows, t.cost_overrides), f"{out_dir}/load_counts")
    return out


def revenue_reconciliation_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score every reconciliation hypothesis and write the supporting day-level checks.

    Errors in the supporting sections are recorded in ``errors`` and never raised.
    """
    out_dir = out_dir or run_dir(spark, "reconciliation")
    t = Tables(spark, root)
    state = write_parquet(latest_orders(t.shop_orders), f"{out_dir}/state/orders")
    control = t.control_totals
    matrix = reconcile.recon_order_matrix(state, control)
    formulas = reconcile.recon_refund_formulas(state, control)
    dating = reconcile.recon_refund_dating(state, control)
    summary = write_parquet(reconcile.reconciliation_summary(matrix, formulas, dating), f"{out_dir}/summary")
    net = reconcile.recon_net_revenue(state, control)
    supporting = {
        "daily_components": lambda: reconcile.recon_daily_components(state, control, matrix),
        "net_revenue": lambda: net,
        "status_profile": lambda: orders.status_profile(state),
        "worst_day_drilldown": lambda: reconcile.worst_day_drilldown(state, net),
        "refund_samples": lambda: reconcile.refund_samples(state, control),
    }
    errors = []
    for name, build in supporting.items():
        try:
            build().write.mode("overwrite").parquet(f"{out_dir}/{name}")
        except Exception as exc:
            errors.append((name, f"{type(exc).__name__}: {exc}", traceback.format_exc()))
    spark.createDataFrame(errors, "section string, error string, trace string").write.mode("overwrite").parquet(
        f"{out_dir}/errors"
    )
    return summary


def marketplace_ad_audit(spark: SparkSession, root: str, out_dir: str | None = None, start=jobs.MARKETPLACE_START,
                         end=jobs.MARKETPLACE_END, marketplaces: dict = ad_exports.DEFAULT_MARKETPLACES) -> DataFrame:
    """Write the per-file audit, daily spend per shop and missing dates; return per-shop totals."""
    out_dir = out_dir or run_dir(spark, "marketplace_audit")
    parsed = ad_exports.parse_files(Tables(spark, root).ad_export_files)
    files = write_parquet(ad_exports.file_summary(parsed), f"{out_dir}/files")
    write_parquet(ad_exports.audit_files(files), f"{out_dir}/file_audit")
    daily = write_parquet(marketplace.daily_from_files(files, marketplaces), f"{out_dir}/daily_spend")
    write_parquet(marketplace.calendar_gaps(daily, start, end), f"{out_dir}/missing_dates")
    return marketplace.marketplace_ad_audit(daily, start, end)

