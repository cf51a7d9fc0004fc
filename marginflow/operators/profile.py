"""Load accounting: how input rows are consumed through loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions import blank_to_null
from marginflow.operators import costs, fees


def _long(df: DataFrame, input_name: str, metrics: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics])
    return df.select(F.lit(input_name).alias("input"), F.explode(pairs).alias("p")).select("input", "p.metric", "p.value")


def expense_load_counts(expense_rows: DataFrame) -> DataFrame:
    """Expense rows read, missing a document, duplicated, excluded, without digits, routed, per source."""
    deduped = fees.expense_dedup(expense_rows)
    routed = fees.route_expenses(deduped)
    raw = expense_rows.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(blank_to_null("doc_no").isNull()).alias("missing_document"),
    )
    stages = routed.agg(
        F.count(F.lit(1)).alias("deduped"),
        F.count_if(F.col("join_field").isNull()).alias("excluded_source"),
        F.count_if((F.col("join_field") == "order_number") & F.col("join_key").isNull()).alias("no_reference_digits"),
        F.count_if(F.col("join_key").isNotNull()).alias("routed"),
    )
    # Two single-row global aggregates merged into one row without a join.
    totals = raw.unionByName(stages, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("rows_read", "missing_document", "deduped", "excluded_source", "no_reference_digits", "routed")]
    ).withColumn("duplicates", F.col("rows_read") - F.col("missing_document") - F.col("deduped"))
    fixed = _long(
        totals, "expenses",
        ["rows_read", "missing_document", "duplicates", "excluded_source", "no_reference_digits", "routed"],
    )
    per_source = deduped.groupBy(
        F.concat(F.lit("source:"), F.coalesce(F.col("source"), F.lit("null"))).alias("metric")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(F.lit("expenses").alias("input"), "metric", "value")
    return fixed.unionByName(per_source)


def cost_load_counts(cost_sheet_rows: DataFrame, combo_sheet_rows: DataFrame, cost_overrides: DataFrame) -> DataFrame:
    """SKUs listed, bundles, overrides kept and SKUs finally costed."""
    listed = costs.sku_cost_table(cost_sheet_rows)
    bom = costs.bundle_bom(combo_sheet_rows)
    over = costs.cost_overrides_table(cost_overrides)
    eff = costs.effective_cost(listed, costs.bundle_cost_rollup(bom, listed), over)
    parts = [
        listed.agg(F.count(F.lit(1)).alias("v")).select(F.lit("skus_listed").alias("metric"), "v"),
        bom.agg(F.count_distinct("bundle_sku").alias("v")).select(F.lit("bundles").alias("metric"), "v"),
        over.agg(F.count(F.lit(1)).alias("v")).select(F.lit("overrides").alias("metric"), "v"),
        eff.agg(F.count(F.lit(1)).alias("v")).select(F.lit("skus_costed").alias("metric"), "v"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit("costs").alias("input"), "metric", F.col("v").cast("bigint").alias("value"))


def load_profile(expense_rows, cost_sheet_rows, combo_sheet_rows, cost_overrides) -> DataFrame:
    return expense_load_counts(expense_rows).unionByName(
        cost_load_counts(cost_sheet_rows, combo_sheet_rows, cost_overrides)
    )
