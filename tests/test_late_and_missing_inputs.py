"""Files that arrive late reach the published report, and ad sources that can't be read leave the rest of it intact."""

import datetime as dt

from pyspark.sql import functions as F

from marginflow.operators import marketplace, reports
from marginflow.plans import jobs, publish, refresh
from marginflow.sources.tables import Tables


def in_cents(df):
    """Rows with amounts in cents, since spend shares are binary fractions."""
    return sorted(map(str, df.select(*[F.round(c, 2).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes]).collect()))


def test_late_files_change_the_days_that_a_full_run_would(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    found = in_cents(refresh.daily_pnl_late_inputs(spark, root, state_dir=f"{tmp_path}/state"))
    t, cutoff = Tables(spark, root), F.lit("2026-05-20").cast("timestamp_ntz")
    early = t.with_tables(**{name: getattr(t, name).where(F.col(arrived) < cutoff) for name, arrived in refresh.ARRIVES_LATE.items()})
    whole = jobs.daily_table(t)
    assert found == in_cents(reports.changed_days(jobs.daily_table(early), whole)) and found
    # The same files once more change nothing.
    assert in_cents(refresh.daily_pnl_incremental_refresh(spark, root, f"{tmp_path}/state")) == in_cents(whole)


def test_a_damaged_ad_source_takes_only_its_own_sections_with_it(spark, data_root, tmp_path):
    spark.createDataFrame([("damaged",)], "line string").write.text(f"{tmp_path}/landed")
    manifest = publish.scheduled_report_export(
        spark, f"{data_root}/sf0.001", f"{tmp_path}/export", paths={"ad_export_files": f"{tmp_path}/landed"}
    )
    status = {r.section: (r.status, r.error is None) for r in manifest.collect()}
    assert len(status) == 12
    assert {s for s, (state, _) in status.items() if state == "failed"} == {"marketplace_ad_daily"}
    assert {s for s, (state, _) in status.items() if state == "partial"} == {"daily_pnl", "channel_pnl"}
    assert all((state == "ok") == clean for state, clean in status.values())
    spend = spark.read.schema("ads_spend double").json(f"{tmp_path}/export/sections/daily_pnl").agg(F.sum("ads_spend")).first()[0]
    social = jobs.ad_spend_daily(spark, f"{data_root}/sf0.001").agg(F.sum("spend")).first()[0]
    assert abs(spend - float(social)) < 0.01


def report(header, *rows):
    """A made-up campaign report of one shop and day."""
    return "\n".join(["title", "Tên gian hàng,One", "Khoảng thời gian,01/05/2026 - 01/05/2026", "", header, *rows])


def test_campaigns_are_read_by_header_from_the_fullest_file(spark, data_root):
    files = [
        ("shopee_ads/one/early.csv", report("Thứ tự,Tên Dịch vụ Hiển thị,Số lượt xem,Số lượt click,Lượt chuyển đổi,Doanh số,Chi phí", "1,Tea,900,9,1,10,50")),
        ("shopee_ads/one/late.csv", report("Thứ tự,Chi phí,Doanh số,Tên Dịch vụ Hiển thị,Số lượt click,Số lượt xem", '1,100,1005,"Tea, green",3,800', "2,100,-,Mugs,x", "3,0,0,Idle")),
    ]
    table = spark.createDataFrame([(p, dt.datetime(2026, 5, 2), c) for p, c in files], "path string, modified_at timestamp_ntz, content string")
    found = {r.campaign: tuple(r)[3:] for r in marketplace.marketplace_campaign_report(table).collect()}
    assert {k: tuple(None if v is None else float(v) for v in row) for k, row in found.items()} == {
        "Tea, green": (1, 800, 3, 0, 1005, 100, 108, 0.38, None, 10.05),
        "Mugs": (1, 0, 0, 0, 0, 100, 108, 0, None, 0),
        "Idle": (1, 0, 0, 0, 0, 0, 0, 0, None, None),
    }
    per_shop = jobs.marketplace_campaign_report(spark, f"{data_root}/sf0.01").groupBy("channel", "shop_page").agg(F.sum("spend_before_vat").alias("s"))
    totals = jobs.marketplace_ad_totals(spark, f"{data_root}/sf0.01").where("spend_before_vat <> 0").select("channel", "shop_page", "spend_before_vat")
    assert sorted(map(tuple, per_shop.where("s <> 0").collect()), key=str) == sorted(map(tuple, totals.collect()), key=str)
