"""Scalar building blocks: typed time literals, ranges, calendar keys and rates.

All of them are plain Spark expressions, so they stay inside whole-stage
codegen and constant-fold into the Parquet scan's pushed filters.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType

# Counts are divided as exact decimals so that half-up rounding is exact.
_COUNT_DECIMAL = DecimalType(20, 0)


def ts(value: str | _dt.date | _dt.datetime) -> Column:
    """A `timestamp_ntz` literal; a bare date means midnight of that day."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast(TimestampNTZType())


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class TimeRange:
    """A range of `created_at` values with explicit open or closed ends.

    `None` for an end means unbounded. Dates mean midnight, so a closed end of
    "2014-02-01" keeps only the first instant of that day.
    """

    start: str | None = None
    end: str | None = None
    start_inclusive: bool = True
    end_inclusive: bool = True

    @classmethod
    def before(cls, end: str) -> "TimeRange":
        """Everything strictly before `end`."""
        return cls(None, end, True, False)

    @classmethod
    def since(cls, start: str) -> "TimeRange":
        """Everything at or after `start`."""
        return cls(start, None, True, True)

    @classmethod
    def closed(cls, start: str, end: str) -> "TimeRange":
        """[start, end], both ends included."""
        return cls(start, end, True, True)

    @classmethod
    def open(cls, start: str, end: str) -> "TimeRange":
        """(start, end), both ends excluded."""
        return cls(start, end, False, False)

    @classmethod
    def half_open(cls, start: str, end: str) -> "TimeRange":
        """[start, end)."""
        return cls(start, end, True, False)

    def cond(self, col: str | Column = "created_at") -> Column:
        """The filter predicate on `col`; a literal true for an unbounded range."""
        c = _as_col(col)
        out = F.lit(True)
        if self.start is not None:
            out = out & ((c >= ts(self.start)) if self.start_inclusive else (c > ts(self.start)))
        if self.end is not None:
            out = out & ((c <= ts(self.end)) if self.end_inclusive else (c < ts(self.end)))
        return out


ALL_TIME = TimeRange()


def mysql_week(col: str | Column = "created_at") -> Column:
    """Week number 0-53 with weeks starting on Sunday.

    Days before the year's first Sunday are week 0, so a week that spans New
    Year splits in two. `weekofyear` and `date_trunc('week')` start on Monday
    and cannot be used here.
    """
    c = _as_col(col)
    return F.floor((F.dayofyear(c) + F.lit(7) - F.dayofweek(c)) / F.lit(7)).cast("int")


def week_start_sunday(col: str | Column = "created_at") -> Column:
    """The Sunday on or before the given time, as a date."""
    d = F.to_date(_as_col(col))
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))


def week_start_monday(col: str | Column = "created_at") -> Column:
    """The Monday on or before the given time, as a date."""
    d = F.to_date(_as_col(col))
    return F.date_sub(d, F.weekday(d))


def ratio(numerator: str | Column, denominator: str | Column, scale: int = 4) -> Column:
    """numerator / denominator rounded half up to `scale` places, as a double.

    The division runs on decimals so ties round exactly; a zero or null
    divisor gives null instead of an error.
    """
    n = _as_col(numerator).cast(_COUNT_DECIMAL)
    q = F.try_divide(n, _as_col(denominator).cast(_COUNT_DECIMAL))
    return F.round(q, scale).cast("double")


def pct(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """100 * numerator / denominator rounded half up to `scale` places, as a double."""
    n = _as_col(numerator).cast(_COUNT_DECIMAL) * F.lit(100)
    q = F.try_divide(n, _as_col(denominator).cast(_COUNT_DECIMAL))
    return F.round(q, scale).cast("double")


def money_ratio(numerator: str | Column, denominator: str | Column, scale: int = 6) -> Column:
    """A money amount divided by a count, rounded half up, as a double."""
    q = F.try_divide(_as_col(numerator), _as_col(denominator).cast(_COUNT_DECIMAL))
    return F.round(q, scale).cast("double")


def count_when(cond: Column) -> Column:
    """Rows for which `cond` holds; 0 when none."""
    return F.count_if(cond)


def sum_when(cond: Column, value: str | Column) -> Column:
    """Sum of `value` over rows where `cond` holds."""
    return F.sum(F.when(cond, _as_col(value)))
