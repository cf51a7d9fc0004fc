"""Column expressions shared by the jobs: lenient parsing, rounding, tagging."""

from marginflow.functions.parse import (
    trim_ws,
    blank_to_null,
    money,
    money_or_null,
    quantity,
    integer_text,
    number_or_zero,
    wall_clock,
    wall_clock_date,
    local_date,
    utc_date,
    trailing_digits,
    day_of_text,
)
from marginflow.functions.rounding import round_half_away, pct_1dp
from marginflow.functions.tagging import ad_channel

__all__ = [
    "trim_ws",
    "blank_to_null",
    "money",
    "money_or_null",
    "quantity",
    "integer_text",
    "number_or_zero",
    "wall_clock",
    "wall_clock_date",
    "local_date",
    "utc_date",
    "trailing_digits",
    "day_of_text",
    "round_half_away",
    "pct_1dp",
    "ad_channel",
]
