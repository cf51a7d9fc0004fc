"""Hand-built rows for the documented edge cases of single operators."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marginflow.functions import ad_channel, local_date, pct_1dp, round_half_away
from marginflow.operators import attribution, costs, orders


def test_shop_page_tags(spark):
    rows = [("page_X, lazada_Y",), ("page_id_1",), (None,), ("",), ("Shopee Channel1, SHOPEE_North Bay",),
            ("page_id_5, page_Main",), ("\tTiktok_South ,x",)]
    df = spark.createDataFrame(rows, "tags string").select(orders.shop_page_of(F.col("tags")).alias("s"))
    assert [r.s for r in df.collect()] == ["Y", "", "", "", "North Bay", "Main", "South"]


def test_local_business_date(spark):
    rows = [("2026-06-01T16:59:59Z",), ("2026-06-01T17:00:00Z",), ("junk",), ("",), ("2026",),
            ("2026-06-01T10:00:00+07:00",), ("2026-06-01",), ("2026-06-01T23:10:00.123Z",)]
    df = spark.createDataFrame(rows, "c string").select(local_date("c").alias("d"))
    got = [r.d for r in df.collect()]
    d = dt.date
    assert got == [d(2026, 6, 1), d(2026, 6, 2), None, None, None, d(2026, 6, 1), d(2026, 6, 1), d(2026, 6, 2)]


def test_refund_line_value_rules(spark):
    schema = ("refunds array<struct<id:bigint, processed_at:string, created_on:string, "
              "refund_line_items:array<struct<subtotal:string, quantity:bigint, line_item:struct<price:string>>>>>")
    def li(sub, q, p):
        return {"subtotal": sub, "quantity": q, "line_item": {"price": p}}

    refunds = [
        {"id": 1, "processed_at": "2026-06-03T18:00:00Z", "created_on": None, "refund_line_items": [li("0", 2, "50")]},
        {"id": 2, "processed_at": "bad", "created_on": "2026-06-04T01:00:00Z", "refund_line_items": [li(None, 2, "50")]},
        {"id": 2, "processed_at": None, "created_on": None, "refund_line_items": [li(" 30 ", None, "9")]},
    ]
    df = spark.createDataFrame([(7, refunds)], f"id bigint, {schema}")
    got = {(r.refund_id, r.refund_date, r.amount) for r in orders.explode_refunds(df).collect()}
    assert got == {(2, dt.date(2026, 6, 4), Decimal("100.00")), (2, None, Decimal("30.00"))}


def test_campaign_channel(spark):
    names = [("IG Story",), ("x_ig_y",), ("[IG] sale",), ("Instagram reach",), ("BIG sale",), ("IG2",), (None,)]
    df = spark.createDataFrame(names, "n string").select(ad_channel(F.col("n")).alias("c"))
    assert [r.c for r in df.collect()] == ["instagram"] * 4 + ["facebook"] * 3


def test_listed_cost_text(spark):
    rows = [("1,200 đ",), ("120.000",), ("1.200.000",), ("liên hệ",), (None,), ("45000.0",)]
    df = spark.createDataFrame(rows, "c string").select(costs.cost_text_value(F.col("c")).alias("v"))
    assert [r.v for r in df.collect()] == [Decimal(x) for x in ("1200", "120", "0", "0", "0", "45000")]


def test_half_away_rounding(spark):
    df = spark.createDataFrame([(2.675,), (0.25,), (-0.25,), (1.005,)], "x double").select(
        round_half_away(F.col("x"), 2).alias("r2"), round_half_away(F.col("x"), 1).alias("r1")
    )
    got = [(r.r2, r.r1) for r in df.collect()]
    assert got[1][1] == 0.3 and got[2][1] == -0.3
    zero = spark.createDataFrame([(5.0, 0.0)], "a double, b double").select(pct_1dp(F.col("a"), F.col("b")).alias("p"))
    assert zero.first().p == 0.0


def test_prorata_split_examples(spark):
    sales = spark.createDataFrame(
        [("d1", "fb", "A", 300.0), ("d1", "fb", "B", 100.0), ("d2", "fb", "A", 300.0), ("d2", "fb", "B", -100.0),
         ("d3", "fb", "A", 0.0), ("d3", "fb", "B", 0.0)],
        "date string, channel string, shop_page string, gross_revenue double",
    )
    spend = spark.createDataFrame(
        [("d1", "fb", 100.0), ("d2", "fb", 100.0), ("d3", "fb", 100.0), ("d4", "fb", 40.0), ("d1", "ig", 7.0)],
        "date string, channel string, spend double",
    )
    got = {(r.date, r.channel, r.shop_page): r.ads_spend for r in attribution.prorata_allocation(sales, spend).collect()}
    assert got == {
        ("d1", "fb", "A"): 75.0, ("d1", "fb", "B"): 25.0,
        ("d2", "fb", "A"): 150.0, ("d2", "fb", "B"): -50.0,
        ("d3", "fb", "A"): 50.0, ("d3", "fb", "B"): 50.0,
        ("d4", "fb", ""): 40.0, ("d1", "ig", ""): 7.0,
    }
    pinned = attribution.pinned_allocation(sales, spend, {"ig": "Main"})
    assert {(r.date, r.channel, r.shop_page): r.ads_spend for r in pinned.collect()}[("d1", "ig", "Main")] == 7.0
