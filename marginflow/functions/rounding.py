"""Rounding half away from zero on doubles.

``round`` and ``bround`` act on the binary value of a double and can disagree
with decimal intuition (1.005, 2.675).  Reports round with the explicit
formula ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, digits: int) -> Column:
    x = c.cast("double")
    scale = float(10 ** digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale


def pct_1dp(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator to one decimal; 0 when the denominator is 0."""
    den = denominator.cast("double")
    raw = F.lit(100.0) * numerator.cast("double") / den
    return F.when(den == 0, F.lit(0.0)).otherwise(round_half_away(raw, 1))
