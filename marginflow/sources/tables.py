"""Landed input tables, one parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Inputs of the profit-and-loss jobs.
TABLE_NAMES = (
    "shop_orders",
    "return_lines",
    "catalog_products",
    "cost_sheet_rows",
    "combo_sheet_rows",
    "cost_overrides",
    "expense_rows",
    "ad_insights",
    "ad_export_files",
    "control_totals",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The table as a glob, which a file stream accepts whether the table is one file or a folder of them."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one input table; filters and projections push into the parquet reader."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Attribute access to the input tables under one folder: ``Tables(spark, root).shop_orders``."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.overrides = dict(overrides or {})
        self._loaded: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        if name in self.overrides:
            return self.overrides[name]
        # One relation per table: listing and schema are read once, and repeated uses share it.
        if name not in self._loaded:
            self._loaded[name] = read_table(self.spark, self.folder, name)
        return self._loaded[name]

    def with_tables(self, **tables: DataFrame) -> "Tables":
        """The same folder with some tables replaced (for example by merged state)."""
        return Tables(self.spark, self.folder, {**self.overrides, **tables})
