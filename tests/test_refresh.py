"""Incremental jobs give the batch result however rows arrive, and a second call handles new files only."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginflow.operators import ads, fees, reports
from marginflow.plans import jobs, publish, refresh
from marginflow.sources.tables import TABLE_NAMES, Tables

# Arrival columns of the tables that grow, and the moment that splits them into two deliveries.
ARRIVALS = {"shop_orders": "fetched_at", "ad_insights": "fetched_at", "ad_export_files": "modified_at"}
SPLIT = "timestamp_ntz'2026-03-01'"


@pytest.fixture
def deliver(spark, data_root, tmp_path):
    """Returns a function that lands the earlier or the later part of every growing table."""
    source, root = Tables(spark, f"{data_root}/sf0.001"), f"{tmp_path}/landed"
    for name in set(TABLE_NAMES) - set(ARRIVALS):
        getattr(source, name).write.parquet(f"{root}/{name}.parquet")

    def land(later: bool) -> str:
        for name, arrived in ARRIVALS.items():
            part = f"{arrived} {'>=' if later else '<'} {SPLIT}"
            getattr(source, name).where(part).write.mode("append").parquet(f"{root}/{name}.parquet")
        return root

    return land


def same(left, right):
    right = right.select(*left.columns)
    assert left.count() > 0
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_daily_report_follows_new_arrivals(spark, deliver, tmp_path):
    for later in (False, True):
        root = deliver(later)
        found = refresh.daily_pnl_incremental_refresh(spark, root, f"{tmp_path}/state")
        # Compared in cents: spend shares are binary fractions.
        cents = [F.round(c, 2).alias(c) if kind == "double" else F.col(c) for c, kind in found.dtypes]
        same(found.select(*cents), jobs.daily_pnl(spark, root).select(*cents))


def report_file(shop: str, cost: int) -> str:
    """A made-up ad report of one day."""
    return f"title\nTên gian hàng,{shop}\nKhoảng thời gian,01/05/2026 - 01/05/2026\n\nThứ tự,Chi phí\n1,{cost}\n"


def sections(spark, folder):
    names = [p.name for p in (folder / "sections").iterdir()]
    return {n: sorted(r.value for r in spark.read.text(f"{folder}/sections/{n}").collect()) for n in names}


def test_report_export_keeps_state_and_survives_a_failing_section(spark, deliver, tmp_path, monkeypatch):
    root, at = deliver(False), f"{tmp_path}/state"
    first = publish.scheduled_report_export(spark, root, f"{tmp_path}/first", at).collect()
    assert len(first) == 12 and all(r.status == "ok" and r.error is None for r in first)

    def broken(*_):
        raise ValueError("no control totals today")

    with monkeypatch.context() as patch:
        patch.setattr(publish.reconcile, "recon_net_revenue", broken)
        again = {r.section: r for r in publish.scheduled_report_export(spark, root, f"{tmp_path}/again", at).collect()}
    failed = again.pop("recon_net_revenue")
    assert (failed.status, failed.rows, failed.error) == ("failed", 0, "ValueError: no control totals today")
    # Without new arrivals the other sections are the same to the last digit.
    before, after = sections(spark, tmp_path / "first"), sections(spark, tmp_path / "again")
    assert after and all(before[n] == rows for n, rows in after.items())

    root = deliver(True)
    rows = {r.section: r.rows for r in publish.scheduled_report_export(spark, root, f"{tmp_path}/later", at).collect()}
    assert rows["daily_pnl"] == jobs.daily_pnl(spark, root).count()
    assert rows["ad_lifetime"] == jobs.ad_lifetime(spark, root).count()

    monkeypatch.setattr(reports, "daily_pnl", broken)
    with pytest.raises(ValueError):
        publish.scheduled_report_export(spark, root, f"{tmp_path}/failing", at)


def test_report_sections_share_the_fees_per_order_key(spark, data_root, tmp_path, monkeypatch):
    t = Tables(spark, f"{data_root}/sf0.001")
    expected = [jobs.fee_join_coverage(spark, t.folder), jobs.join_key_samples(spark, t.folder)]
    passes, dedup = [], fees.expense_dedup
    monkeypatch.setattr(fees, "expense_dedup", lambda rows: passes.append(rows) or dedup(rows))
    tables = {"ad_days": jobs.ad_day_table(t), "ad_lifetime": jobs.ad_lifetime(spark, t.folder), "market": jobs.marketplace_daily_table(t)}
    built = publish.report_sections(t, tables, ads.AlertRules(), None, str(tmp_path))
    same(built["fee_join_coverage"](), expected[0])
    same(built["join_key_samples"](), expected[1])
    same(built["product_pnl"](), jobs.product_pnl(spark, t.folder))
    assert len(passes) == 1
