"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.session import work_root


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table under a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then see the same rows even if an executor is lost, and nothing upstream runs twice.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, a null one as the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body (or a loop in it) uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
