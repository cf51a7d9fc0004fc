"""Lenient parsing of the text fields the sources deliver.

Money, counts and times arrive as free text.  Every parser here is a plain
Spark expression (``try_cast`` guarded by a regex) so it stays inside
whole-stage code generation and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
QTY = "decimal(18,4)"

# White space trimmed from both ends: the characters Python's str.isspace() accepts.
# Spark's plain trim only strips spaces; trimming a character set avoids a regex per value.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# A full ISO wall-clock prefix: yyyy-MM-ddTHH:mm:ss.
_ISO_CLOCK = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip white space of any kind from both ends; null stays null."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with empty strings turned into null."""
    t = trim_ws(c)
    return F.when(t != "", t)


def money_or_null(c: Column | str) -> Column:
    """Trimmed text read as decimal(18,2); null when blank or unreadable."""
    return trim_ws(c).try_cast(MONEY)


def money(c: Column | str) -> Column:
    """Trimmed text read as decimal(18,2); null, blank or junk gives 0."""
    return F.coalesce(money_or_null(c), F.lit(0).cast(MONEY))


def quantity(c: Column | str) -> Column:
    """Trimmed text read as decimal(18,4); null, blank or junk gives 0."""
    return F.coalesce(trim_ws(c).try_cast(QTY), F.lit(0).cast(QTY))


def integer_text(c: Column | str) -> Column:
    """Integer counts that may be written with decimals (``12.00``); junk gives 0."""
    # Most counts read as they stand, and trimming costs more than reading.
    number = F.coalesce(_col(c).try_cast("decimal(38,6)"), trim_ws(c).try_cast("decimal(38,6)"))
    return F.coalesce(number.try_cast("bigint"), F.lit(0).cast("bigint"))


def number_or_zero(c: Column | str) -> Column:
    """Text read as a finite double; junk, NaN and null give 0."""
    d = trim_ws(c).try_cast("decimal(38,10)").cast("double")
    return F.coalesce(d, F.lit(0.0))


def wall_clock(c: Column | str) -> Column:
    """The first 19 characters read as ``yyyy-MM-ddTHH:mm:ss`` wall clock.

    Any offset or fraction after them is ignored, so ``...+07:00`` keeps its
    written clock.  Returns timestamp_ntz, independent of the session zone.
    """
    head = F.substring(_col(c), 1, 19)
    return F.when(head.rlike(_ISO_CLOCK), head.try_cast("timestamp_ntz"))


def wall_clock_date(c: Column | str) -> Column:
    """The first 10 characters read as an ISO date, else null."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(_ISO_DATE), head.try_cast("date"))


def local_date(c: Column | str, offset_hours: int = 7) -> Column:
    """Local trading day: wall clock plus ``offset_hours``, else the date prefix."""
    shifted = wall_clock(c) + F.expr(f"INTERVAL {int(offset_hours)} HOURS")
    return F.coalesce(F.to_date(shifted), wall_clock_date(c))


def utc_date(c: Column | str) -> Column:
    """Unshifted day of the written clock, else the date prefix."""
    return F.coalesce(F.to_date(wall_clock(c)), wall_clock_date(c))


def trailing_digits(c: Column | str) -> Column:
    """The run of digits ending the trimmed text, leading zeros kept; else null."""
    d = F.regexp_extract(trim_ws(c), r"(\d+)$", 1)
    return F.when(d != "", d)


def day_of_text(c: Column | str) -> Column:
    """Trimmed text read as a ``dd/MM/yyyy`` day; null when unreadable."""
    return F.to_date(F.try_to_timestamp(trim_ws(c), F.lit("dd/MM/yyyy")))
