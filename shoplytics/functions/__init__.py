"""Column expressions shared by the analyses: time ranges, calendar keys, rates."""

from shoplytics.functions.exprs import (
    TimeRange,
    count_when,
    money_ratio,
    mysql_week,
    pct,
    ratio,
    ts,
    week_start_monday,
    week_start_sunday,
)

__all__ = [
    "TimeRange",
    "count_when",
    "money_ratio",
    "mysql_week",
    "pct",
    "ratio",
    "ts",
    "week_start_monday",
    "week_start_sunday",
]
