"""Rules shown on a few rows made up for the test, with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from marginflow.operators import ads, reports
from marginflow.sources import ad_exports, pages
from marginflow.sources.pages import ORDER_DDL


def order_rows(spark, *rows):
    """Orders with the given fields; all others are null or empty."""
    columns = spark.createDataFrame([], ORDER_DDL).schema
    blank = {"line_items": [], "refunds": []}
    return spark.createDataFrame([tuple({**blank, **row}.get(c) for c in columns.names) for row in rows], columns)


def refund(number, price, quantity=1):
    line = {"quantity": quantity, "line_item": {"price": price}}
    return {"id": number, "processed_at": "2026-05-20T01:00:00Z", "refund_line_items": [line]}


def test_alert_rules_name_what_they_broke(spark):
    columns = "ad_id string, ad_name string, campaign_name string, spend decimal(18,2), clicks long, impressions long, results double, ctr double, cpc double, cpa double"
    rows = spark.createDataFrame(
        [
            ("dear", "a", "c", Decimal(8000), 2, 100, 1.0, 2.0, 4000.0, 8000.0),
            ("unseen", "b", "c", Decimal(600000), 300, 60000, 0.0, 0.5, 2000.0, None),
            ("fine", "c", "c", Decimal(1000), 10, 500, 1.0, 2.0, 100.0, 1000.0),
        ],
        columns,
    )
    found = {r.ad_id: r.violations for r in ads.ad_rule_violations(rows).collect()}
    assert found == {"dear": ["cpc_max"], "unseen": ["ctr_min", "spend_no_result"]}
    assert ads.ad_rule_violations(rows, ads.AlertRules(None, None, None, None)).count() == 0


def test_fee_map_counts_each_order_that_shares_a_key(spark):
    facts = spark.createDataFrame(
        [(1, "web", "s", "N1", 1), (2, "web", "s", "N1", 2)], "id long, channel string, shop_page string, name string, order_number long"
    ).withColumns({m: F.lit(3).cast("decimal(18,2)") for m in ("gross_revenue", "cogs", "total_fee", "revenue_recorded")})
    fees = spark.createDataFrame([("name", "N1", "post", Decimal(3))], "join_field string, join_key string, fee_name string, amount decimal(18,2)")
    total = reports.totals_with_fee_breakdown(facts, fees, ["channel", "shop_page"]).first()
    assert (total.orders, total.total_fee, total.fee_breakdown) == (2, 6, {"post": Decimal(6)})


def test_first_ad_set_name_comes_from_a_dated_row(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 3)
    pulls = spark.createDataFrame(
        [("1", "bad", "undated", early), ("1", "2026-01-01", "first", early), ("1", "2026-01-02", "second", late)],
        "ad_id string, date_start string, adset_name string, fetched_at timestamp_ntz",
    )
    others = {c: F.lit("1") for c in ("ad_name", "adset_id", "campaign_id", "campaign_name", "spend", "impressions", "clicks")}
    pulls = pulls.withColumns(others).withColumn("actions", F.lit(None).cast("array<struct<action_type:string,value:string>>"))
    found = ads.ad_lifetime(ads.ad_days(pulls)).first()
    assert (found.adset_name, found.days, found.spend) == ("first", 2, 3)


def test_spend_report_reads_its_columns_once(spark, data_root):
    from marginflow.plans import jobs

    plan = jobs.ad_spend_daily(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and "actions" not in plan and "ad_name" not in plan


def test_order_pages_since_a_day_skip_blank_dates(spark, tmp_path):
    (tmp_path / "p.json").write_text(json.dumps({"orders": [{"id": 1, "created_on": ""}, {"id": 2, "created_on": "2026-05-02T00:00:00Z"}]}))
    assert [r.id for r in pages.read_order_pages(spark, str(tmp_path / "p.json"), since="2026-05-01").collect()] == [2]


def test_ad_reports_may_indent_labels_but_not_shorten_dates(spark):
    def report(period):
        return f"title\n  Tên gian hàng,shop one\n Khoảng thời gian,{period}\n\nThứ tự,Chi phí\n1,5\n"

    files = [("a.csv", report("01/05/2026 - 01/05/2026")), ("b.csv", report("1/5/2026 - 1/5/2026")), ("c.csv", report("01/05/2026 - 01/05/2026"))]
    table = spark.createDataFrame(files, "path string, content string").withColumn("modified_at", F.lit(dt.datetime(2026, 5, 2)))
    found = {r.path: (r.status, r.shop, r.copies) for r in ad_exports.ad_export_audit(table).collect()}
    assert found == {"a.csv": ("ok", "shop one", 2), "b.csv": ("no_shop_or_date", "shop one", 0), "c.csv": ("ok", "shop one", 2)}
