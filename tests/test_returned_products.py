"""Refunds booked back to products: a worked example made up for the test, and totals over whole tables."""

import datetime as dt

from pyspark.sql import functions as F
from marginflow.plans import jobs
from tests.test_small_rows import order_rows, refund


def tea_shop(spark, *more):
    """One order of four cups and a pot, three cups and the pot being a set, with two refunds: all inputs of the product reports."""
    lines = [{"product_id": 1, "variant_id": 11, "quantity": 4, "price": "10", "title": "Cup"}, {"product_id": 2, "variant_id": 12, "quantity": 1, "price": "30", "title": "Pot"}]
    refunds = [refund(5, "20"), refund(6, "7")]
    orders = order_rows(spark, {"id": 1, "line_items": lines, "refunds": refunds}, *more).select("id", "line_items", "refunds")
    orders = orders.withColumns({"date": F.lit(dt.date(2026, 5, 1)), "channel": F.lit("web"), "shop_page": F.lit(None).cast("string")})
    slips = spark.createDataFrame([(5, 1, 11)], "refund_id long, line_no int, variant_id long")
    variants = spark.createDataFrame([(11, "CUP"), (12, "POT")], "variant_id long, sku string")
    bom = spark.createDataFrame([("CB1", "Tea set", "CUP", 3), ("CB1", "Tea set", "POT", 1)], "bundle_sku string, bundle_name string, component_sku string, qty int")
    bom = bom.withColumn("qty", F.col("qty").cast("decimal(18,4)"))
    costs = spark.createDataFrame([("CUP", 4), ("CB1", 20)], "sku string, unit_cost int")
    return orders, slips, variants, bom, costs


def test_sales_and_refunds_add_up_to_their_reports(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = f"{data_root}/{folder}"
        total = jobs.product_pnl_refund_adjusted(spark, root).agg(F.sum("refund_value"), F.sum("revenue"), F.sum("cogs")).first()
        sales = jobs.product_pnl(spark, root).agg(F.sum("revenue"), F.sum("cogs")).first()
        refunds = jobs.refund_events(spark, root).agg(F.sum("amount").cast("double")).first()
        assert all(abs(a - b) < 0.01 for a, b in zip(total, [*refunds, *sales]))
