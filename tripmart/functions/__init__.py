"""Column expressions: conversions, calendar fields, totals and exact decimal arithmetic."""

from tripmart.functions.columns import (
    airport_flag,
    average_speed,
    day_name,
    duration_minutes,
    flag_is_yes,
    money,
    nz,
    sum_of,
    to_money,
    weekend_flag,
)
from tripmart.functions.decimals import exact_mean, exact_ratio, mean6_then_cents, percent_of

__all__ = [
    "airport_flag",
    "average_speed",
    "day_name",
    "duration_minutes",
    "exact_mean",
    "exact_ratio",
    "mean6_then_cents",
    "flag_is_yes",
    "money",
    "nz",
    "percent_of",
    "sum_of",
    "to_money",
    "weekend_flag",
]
