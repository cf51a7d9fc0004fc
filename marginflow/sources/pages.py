"""Landed API pages: order pages, order snapshots and ad insight pages, as JSON files.

Pages are read against the declared row schemas with the JSON source, so
files are split and parsed on the executors; a record that does not parse
lands in a corrupt-record column instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.functions import wall_clock_date
from marginflow.sources.schemas import AD_INSIGHT_DDL, ORDER_DDL, struct_of

CORRUPT = "_corrupt_record"


def _page_schema(field: str, row_ddl: str, as_map: bool = False) -> T.StructType:
    row = struct_of(row_ddl)
    inner = T.MapType(T.StringType(), row) if as_map else T.ArrayType(row)
    return T.StructType([T.StructField(field, inner), T.StructField(CORRUPT, T.StringType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("multiLine", "true")
        .json(path)
    )


def read_order_pages(spark: SparkSession, path: str, since=None) -> DataFrame:
    """Order rows from page files ``{"orders": [...]}``; optional lower bound on the creation date."""
    pages = _read(spark, path, _page_schema("orders", ORDER_DDL))
    rows = pages.select(F.explode("orders").alias("o")).select("o.*")
    if since is not None:
        rows = rows.where(wall_clock_date("created_on") >= F.lit(since).cast("date"))
    return rows


def read_order_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Order rows from snapshot files ``{"orders_by_id": {"<id>": {...}}}``."""
    pages = _read(spark, path, _page_schema("orders_by_id", ORDER_DDL, as_map=True))
    return pages.select(F.explode("orders_by_id").alias("k", "o")).select("o.*")


def read_insight_pages(spark: SparkSession, path: str) -> DataFrame:
    """Ad insight rows from page files ``{"data": [...], "paging": {...}}``."""
    pages = _read(spark, path, _page_schema("data", AD_INSIGHT_DDL))
    return pages.select(F.explode("data").alias("r")).select("r.*")


def unreadable_pages(spark: SparkSession, path: str, field: str = "orders") -> DataFrame:
    """Page files that did not parse; ``field`` is the page's list field (orders, orders_by_id or data)."""
    row_ddl = AD_INSIGHT_DDL if field == "data" else ORDER_DDL
    parsed = _read(spark, path, _page_schema(field, row_ddl, as_map=field == "orders_by_id"))
    return parsed.select(F.col("_metadata.file_path").alias("file"), F.col(field).isNull().alias("_empty"), CORRUPT).where(
        F.col(CORRUPT).isNotNull() & F.col("_empty")
    ).select("file", CORRUPT)
