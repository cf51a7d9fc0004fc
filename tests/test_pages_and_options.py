"""Landed JSON pages read back to the same rows; parity options of the cost and fee loaders."""

import datetime as dt
import json

from pyspark.sql import functions as F

from marginflow.operators import costs, fees
from marginflow.sources import pages
from marginflow.sources.tables import Tables


def _jsonable(v):
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, list):
        return [_jsonable(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: _jsonable(x) for k, x in v.asDict().items()}
    return v


def test_order_and_insight_pages_round_trip(spark, data_root, tmp_path):
    t = Tables(spark, f"{data_root}/sf0.001")
    orders = [_jsonable(r) for r in t.shop_orders.collect()]
    for i in range(0, len(orders), 100):
        (tmp_path / f"orders-{i}.json").write_text(json.dumps({"orders": orders[i:i + 100]}, indent=1))
    # A made-up damaged download next to the good pages.
    (tmp_path / "orders-broken.json").write_text('{"orders": [ {"id": 1,')
    got = pages.read_order_pages(spark, str(tmp_path / "orders-*.json"))
    assert got.exceptAll(t.shop_orders).count() == 0 and t.shop_orders.exceptAll(got).count() == 0
    assert pages.unreadable_pages(spark, str(tmp_path / "orders-*.json")).count() == 1
    snap = {str(o["id"]): o for o in orders}
    (tmp_path / "snapshot.json").write_text(json.dumps({"orders_by_id": snap}))
    latest = pages.read_order_snapshot(spark, str(tmp_path / "snapshot.json"))
    assert latest.count() == len(snap)
    ads = [_jsonable(r) for r in t.ad_insights.limit(300).collect()]
    (tmp_path / "ads.json").write_text(json.dumps({"data": ads, "paging": {"next": None}}))
    back = pages.read_insight_pages(spark, str(tmp_path / "ads.json"))
    assert back.exceptAll(t.ad_insights.limit(300)).count() == 0 and back.count() == 300


def test_oldest_export_option(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = spark.createDataFrame(
        [("old.xlsx", t0, 2, "A", "x", "10"), ("old.xlsx", t0, 3, "A", "x", "11"), ("new.xlsx", t1, 2, "A", "x", "20")],
        "file string, file_mtime timestamp_ntz, row_no int, sku string, product_name string, cost_text string",
    )
    newest = costs.sku_cost_table(rows).first().unit_cost
    oldest = costs.sku_cost_table(rows, prefer="oldest").first().unit_cost
    assert (float(newest), float(oldest)) == (20.0, 11.0)


def test_reference_zero_option(spark):
    rows = spark.createDataFrame(
        [("f", 1, "W1", "d", None, "web", "SON007", 5.0), ("f", 2, "W2", "d", None, "web", "SON000", 1.0)],
        "file string, row_no int, doc_no string, recorded_date string, fee_name string, source string, "
        "reference string, amount double",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    keep = {r.join_key for r in fees.expense_key_routing(rows).collect()}
    strip = {r.join_key for r in fees.expense_key_routing(rows, strip_zeros=True).collect()}
    assert keep == {"007", "000"} and strip == {"7", "0"}
