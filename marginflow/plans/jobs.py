"""One job per report or check, each reading its input tables from a folder.

Every function takes ``(spark, root)`` where ``root`` holds one parquet
dataset per input table, and returns a lazy DataFrame.  Parameters keep the
documented defaults and can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.functions import local_date, money
from marginflow.functions.parse import MONEY
from marginflow.operators import ads, bundles, costs, discovery, fees, marketplace, orders, profile, reconcile, refetch, reports
from marginflow.operators.attribution import direct_attribution, pinned_allocation, prorata_allocation, spend_inputs
from marginflow.operators.latest import latest_orders
from marginflow.session import run_dir
from marginflow.sources import ad_exports
from marginflow.sources.tables import Tables

# Default report parameters.
MARKETPLACE_START = dt.date(2025, 7, 1)
MARKETPLACE_END = dt.date(2026, 6, 30)
SUMMARY_AS_OF = dt.date(2026, 6, 30)
EXAMPLE_PINS = {"instagram": "Main"}


# ---- shared building blocks -------------------------------------------------

def cost_inputs(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(variant SKU dimension, effective cost per SKU)."""
    return costs.variant_sku_dim(t.catalog_products), costs.cost_map(
        t.cost_sheet_rows, t.combo_sheet_rows, t.cost_overrides
    )


def facts_and_fee_types(t: Tables, first_day=None, last_day=None) -> tuple[DataFrame, DataFrame]:
    """(facts of all orders, or of those placed in a range of days; fees by type)."""
    variants, cost = cost_inputs(t)
    totals, by_type = fees.fee_tables(t.expense_rows)
    return reports.order_facts(t.shop_orders, variants, cost, totals, first_day=first_day, last_day=last_day), by_type


def ad_day_table(t: Tables, *columns: str) -> DataFrame:
    """Latest ad-days; named ``columns`` besides the key and arrival time keep the scan to what they need."""
    return ads.ad_days(t.ad_insights, ["ad_id", "date", *columns, "fetched_at"] if columns else ads.INSIGHT_COLUMNS)


def marketplace_daily_table(t: Tables) -> DataFrame:
    return marketplace.marketplace_ad_daily(t.ad_export_files)


def spend_inputs_table(t: Tables) -> DataFrame:
    social = ads.ad_spend_daily_by_channel(ad_day_table(t, "channel", "spend"))
    return spend_inputs(social, marketplace_daily_table(t))


def daily_table(t: Tables, pins: dict | None = None) -> DataFrame:
    """The daily report without its final order, for jobs that regroup it."""
    facts, _ = facts_and_fee_types(t)
    return reports.daily_from_sales(reports.daily_sales(facts), spend_inputs_table(t), pins)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the work folder, for jobs that read an expensive table more than once."""
    path = f"{run_dir(df.sparkSession, name)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---- orders -------------------------------------------------------------------

def order_ingest(spark: SparkSession, root: str, since=None) -> DataFrame:
    return orders.order_ingest(Tables(spark, root).shop_orders, since)


def order_shop_attribution(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_shop_attribution(Tables(spark, root).shop_orders)


def order_business_date(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_business_date(Tables(spark, root).shop_orders)


def order_revenue(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_revenue(Tables(spark, root).shop_orders)


def refund_events(spark: SparkSession, root: str) -> DataFrame:
    return orders.refund_events(Tables(spark, root).shop_orders)


def refund_daily_by_shop(spark: SparkSession, root: str) -> DataFrame:
    return orders.refund_daily_by_shop(Tables(spark, root).shop_orders)


def order_cancel_filter(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_cancel_filter(Tables(spark, root).shop_orders)


def status_profile(spark: SparkSession, root: str) -> DataFrame:
    return orders.status_profile(Tables(spark, root).shop_orders)


# ---- costs --------------------------------------------------------------------

def variant_sku_dim(spark: SparkSession, root: str) -> DataFrame:
    return costs.variant_sku_dim(Tables(spark, root).catalog_products)


def sku_cost_table(spark: SparkSession, root: str) -> DataFrame:
    return costs.sku_cost_table(Tables(spark, root).cost_sheet_rows)


def bundle_bom(spark: SparkSession, root: str) -> DataFrame:
    return costs.bundle_bom(Tables(spark, root).combo_sheet_rows)


def bundle_cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return costs.bundle_cost_rollup(costs.bundle_bom(t.combo_sheet_rows), costs.sku_cost_table(t.cost_sheet_rows))


def effective_cost(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return costs.cost_map(t.cost_sheet_rows, t.combo_sheet_rows, t.cost_overrides)


def order_cogs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return costs.order_cogs(t.shop_orders, t.catalog_products, t.cost_sheet_rows, t.combo_sheet_rows, t.cost_overrides)


def cost_gap_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return costs.cost_gap_report(latest_orders(t.shop_orders, ["line_items"]), *cost_inputs(t))


def order_cogs_at_sale(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    placed = latest_orders(t.shop_orders, ["line_items", "created_on"])
    return costs.order_cogs_at_sale(
        placed, costs.variant_sku_dim(t.catalog_products), t.cost_sheet_rows, t.combo_sheet_rows, t.cost_overrides
    )


# ---- fees ---------------------------------------------------------------------

def expense_dedup(spark: SparkSession, root: str) -> DataFrame:
    return fees.expense_dedup(Tables(spark, root).expense_rows)


def expense_key_routing(spark: SparkSession, root: str) -> DataFrame:
    return fees.expense_key_routing(fees.expense_dedup(Tables(spark, root).expense_rows))


def fee_totals(spark: SparkSession, root: str) -> DataFrame:
    return fees.fee_tables(Tables(spark, root).expense_rows)[0]


def fee_by_type(spark: SparkSession, root: str) -> DataFrame:
    return fees.fee_tables(Tables(spark, root).expense_rows)[1]


def order_fee_join(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fees.order_fee_join(t.shop_orders, t.expense_rows)


def order_fee_breakdown(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fees.order_fee_breakdown(t.shop_orders, t.expense_rows)


def fee_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fees.fee_join_coverage(t.shop_orders, t.expense_rows)


def join_key_samples(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    t = Tables(spark, root)
    return fees.join_key_samples(t.shop_orders, t.expense_rows, n)


def settlement_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    placed = placed_orders(t, "name", "order_number", "status", "total_line_items_price", "total_discounts")
    amount = (money("total_line_items_price") - money("total_discounts")).cast(MONEY)
    return fees.settlement_gaps(placed.withColumn("amount", amount), fees.fee_tables(t.expense_rows)[0])


def fee_development(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fees.fee_development(t.shop_orders, t.expense_rows)


# ---- ads ----------------------------------------------------------------------

def ad_insights_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_insights_ingest(Tables(spark, root).ad_insights)


def ad_channel_tagging(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_channel_tagging(Tables(spark, root).ad_insights)


def ad_lifetime(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_lifetime(ad_day_table(Tables(spark, root)))


def ad_hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_hierarchy_rollup(ads.ad_lifetime(ad_day_table(Tables(spark, root))))


def ad_spend_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_spend_by_channel(ad_hierarchy_rollup(spark, root))


def ad_spend_daily(spark: SparkSession, root: str, since=None) -> DataFrame:
    return ads.ad_spend_daily(ad_day_table(Tables(spark, root), "spend"), since)


def ad_spend_daily_by_channel(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    return ads.ad_spend_daily_by_channel(ad_day_table(Tables(spark, root), "channel", "spend"), since, until)


def campaign_spend(spark: SparkSession, root: str, since=None) -> DataFrame:
    return ads.campaign_spend(ad_day_table(Tables(spark, root)), since)


def ad_rule_violations(spark: SparkSession, root: str, rules: ads.AlertRules = ads.AlertRules()) -> DataFrame:
    return ads.ad_rule_violations(ad_lifetime(spark, root), rules)


def adset_rule_violations(spark: SparkSession, root: str, rules: ads.AlertRules = ads.AlertRules()) -> DataFrame:
    return ads.adset_rule_violations(ad_hierarchy_rollup(spark, root), rules)


# ---- marketplace ad reports ------------------------------------------------

def ad_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ad_exports.ad_export_ingest(Tables(spark, root).ad_export_files)


def ad_export_audit(spark: SparkSession, root: str) -> DataFrame:
    return ad_exports.ad_export_audit(Tables(spark, root).ad_export_files)


def marketplace_ad_daily(spark: SparkSession, root: str) -> DataFrame:
    return marketplace_daily_table(Tables(spark, root))


def marketplace_ad_totals(spark: SparkSession, root: str) -> DataFrame:
    return marketplace.marketplace_ad_totals(marketplace_daily_table(Tables(spark, root)))


def marketplace_campaign_report(spark: SparkSession, root: str) -> DataFrame:
    return marketplace.marketplace_campaign_report(Tables(spark, root).ad_export_files)


def calendar_gaps(spark: SparkSession, root: str, start=MARKETPLACE_START, end=MARKETPLACE_END) -> DataFrame:
    return marketplace.calendar_gaps(marketplace_daily_table(Tables(spark, root)), start, end)


def spend_inputs_daily(spark: SparkSession, root: str) -> DataFrame:
    return spend_inputs_table(Tables(spark, root))


# ---- attribution and reports -----------------------------------------------

def enriched_orders(spark: SparkSession, root: str) -> DataFrame:
    """Enriched orders, persisted under the work folder so report sections can reuse the table."""
    facts, _ = facts_and_fee_types(Tables(spark, root))
    path = f"{run_dir(spark, 'enriched_orders')}/enriched_orders"
    facts.write.mode("errorifexists").parquet(path)
    return reports.enriched_orders(spark.read.parquet(path))


def _sales_and_inputs(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Sales rows with their revenue, and the spend to attribute to them."""
    return reports.daily_sales(reports.revenue_facts(t.shop_orders)), spend_inputs_table(t)


def spend_direct_attribution(spark: SparkSession, root: str) -> DataFrame:
    sales, inputs = _sales_and_inputs(Tables(spark, root))
    direct = inputs.where(F.col("mode") == "direct")
    return direct_attribution(sales.select(*reports.KEYS), direct)


def spend_prorata_allocation(spark: SparkSession, root: str) -> DataFrame:
    sales, inputs = _sales_and_inputs(Tables(spark, root))
    return prorata_allocation(sales, inputs.where(F.col("mode") == "prorata").select("date", "channel", "spend"))


def spend_pinned_attribution(spark: SparkSession, root: str, pins: dict | None = None) -> DataFrame:
    sales, inputs = _sales_and_inputs(Tables(spark, root))
    social = inputs.where(F.col("mode") == "prorata").select("date", "channel", "spend")
    return pinned_allocation(sales, social, EXAMPLE_PINS if pins is None else pins)


def daily_pnl(spark: SparkSession, root: str, pins: dict | None = None) -> DataFrame:
    return daily_table(Tables(spark, root), pins).orderBy(*reports.KEYS)


def channel_pnl(spark: SparkSession, root: str, pins: dict | None = None) -> DataFrame:
    t = Tables(spark, root)
    facts, by_type = facts_and_fee_types(t)
    social = ads.ad_spend_by_channel(ads.ad_hierarchy_rollup(ads.ad_lifetime(ad_day_table(t))))
    totals = marketplace.marketplace_ad_totals(marketplace_daily_table(t))
    return reports.channel_pnl(facts, by_type, totals, social, pins)


def channel_roas_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_roas_daily(daily_table(Tables(spark, root)))


def period_pnl(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return reports.period_pnl(daily_table(Tables(spark, root)), start, end)


def rolling_pnl(spark: SparkSession, root: str, windows: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    daily = stored(daily_table(Tables(spark, root)), "daily_pnl")
    return reports.rolling_pnl(daily, daily.agg(F.max("date")).first()[0], windows)


def operating_profit_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.operating_profit_monthly(daily_table(t), fees.expense_dedup(t.expense_rows))


def fee_estimate(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return reports.fee_estimate(daily_table(Tables(spark, root)), days)


def thirty_day_summary(spark: SparkSession, root: str, as_of: dt.date = SUMMARY_AS_OF, days: int = 30) -> DataFrame:
    facts, by_type = facts_and_fee_types(Tables(spark, root), as_of - dt.timedelta(days=days - 1), as_of)
    return reports.sales_summary(facts, by_type)


# ---- bundles and products --------------------------------------------------

def bundle_reassembly(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bundles.bundle_reassembly(
        t.shop_orders, costs.variant_sku_dim(t.catalog_products), costs.bundle_bom(t.combo_sheet_rows)
    )


def placed_orders(t: Tables, *columns: str) -> DataFrame:
    """Latest orders with their local date, channel and shop, and the named columns as stored."""
    latest = latest_orders(t.shop_orders, ["created_on", "source_name", "tags", *columns])
    return latest.select(
        "id", local_date("created_on").alias("date"), F.col("source_name").alias("channel"),
        orders.shop_page_of(F.col("tags")).alias("shop_page"), *columns,
    )


def product_table(t: Tables, build=bundles.product_pnl) -> DataFrame:
    order_rows = placed_orders(t, "line_items")
    variants, cost = cost_inputs(t)
    return build(order_rows, variants, costs.bundle_bom(t.combo_sheet_rows), cost)


def product_pnl(spark: SparkSession, root: str) -> DataFrame:
    return product_table(Tables(spark, root))


def product_pnl_refund_adjusted(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    variants, cost = cost_inputs(t)
    order_rows = placed_orders(t, "line_items", "refunds")
    return bundles.product_pnl_refund_adjusted(
        order_rows, t.return_lines, variants, costs.bundle_bom(t.combo_sheet_rows), cost, keep=stored
    )


def product_full_pnl(spark: SparkSession, root: str, pins: dict | None = None) -> DataFrame:
    t = Tables(spark, root)
    variants, cost = cost_inputs(t)
    facts = stored(facts_and_fee_types(t)[0], "order_facts")
    daily = reports.daily_from_sales(reports.daily_sales(facts), spend_inputs_table(t), pins)
    return bundles.product_full_pnl(
        placed_orders(t, "line_items", "refunds"), t.return_lines, variants, costs.bundle_bom(t.combo_sheet_rows), cost,
        facts, daily, keep=stored,
    )


def bundle_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    baskets = bundles.order_baskets(latest_orders(t.shop_orders, ["line_items"]), costs.variant_sku_dim(t.catalog_products))
    return bundles.bundle_candidates(stored(baskets, "baskets"), costs.bundle_bom(t.combo_sheet_rows))


def product_period_pnl(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return bundles.product_period_pnl(product_table(Tables(spark, root), bundles.product_margins), start, end)


# ---- reconciliation ----------------------------------------------------------

def recon_order_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reconcile.recon_order_matrix(t.shop_orders, t.control_totals)


def recon_daily_components(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    matrix = reconcile.recon_order_matrix(t.shop_orders, t.control_totals)
    return reconcile.recon_daily_components(t.shop_orders, t.control_totals, matrix)


def recon_refund_formulas(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reconcile.recon_refund_formulas(t.shop_orders, t.control_totals)


def recon_refund_dating(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reconcile.recon_refund_dating(t.shop_orders, t.control_totals)


def recon_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reconcile.recon_net_revenue(t.shop_orders, t.control_totals)


def worst_day_drilldown(spark: SparkSession, root: str, days: int = 3, per_day: int = 150) -> DataFrame:
    t = Tables(spark, root)
    check = reconcile.recon_net_revenue(t.shop_orders, t.control_totals)
    return reconcile.worst_day_drilldown(t.shop_orders, check, days, per_day)


def refund_samples(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    t = Tables(spark, root)
    return reconcile.refund_samples(t.shop_orders, t.control_totals, n)


def refetch_window_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return refetch.refetch_window_audit(t.shop_orders, t.ad_insights)


# ---- discovery and load accounting ----------------------------------------

def join_key_discovery(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    t = Tables(spark, root)
    return discovery.join_key_discovery(t.shop_orders, t.expense_rows, top)


def field_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return discovery.field_profile(t.shop_orders, t.catalog_products)


def load_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profile.load_profile(t.expense_rows, t.cost_sheet_rows, t.combo_sheet_rows, t.cost_overrides)
