"""Latest copy per key.

Feeds re-deliver the same entity many times; the copy with the greatest
arrival time is the truth.  ``max_by`` over a struct keeps one row per key
with map-side partial aggregation, so a hot key is reduced inside each
partition before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col``.

    ``columns`` limits the carried columns (column pruning reaches the scan);
    the default carries every column.  Rows equal in keys and ``order_col``
    must be identical copies for the result to be deterministic.
    """
    keys = list(keys)
    carry = [c for c in (columns if columns is not None else df.columns) if c not in keys and c != order_col]
    packed = F.struct(*[F.col(c) for c in carry], F.col(order_col))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order_col)).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in carry], F.col(f"_latest.{order_col}").alias(order_col))
    )


def latest_orders(shop_orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest copy of every order id (greatest ``fetched_at``)."""
    return latest_by(shop_orders.where(F.col("id").isNotNull()), ["id"], "fetched_at", columns)
