"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal without time zone.

    A Python datetime handed to `lit` becomes a zoned timestamp and would
    shift with the session time zone when cast; going through its text keeps
    the wall-clock value whatever the session zone is.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    else:
        text = value.isoformat()
    return F.lit(text).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First day of the month at 00:00, as a timestamp without time zone.

    `date_trunc` would turn a zone-less timestamp into a zoned one, so the
    month is truncated on the date and cast back.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month").cast("timestamp_ntz")


def mean_from_exact_sum(total: Column, count: Column) -> Column:
    """Mean as a double from an exact decimal sum; NULL when the count is 0."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def round_half_even_scaled(x: Column, places: int = 2) -> Column:
    """Round by scaling, rounding half to even and scaling back (x*100 -> rint -> /100)."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def money_sum(x: Column | str) -> Column:
    """Exact sum of a decimal(10,2) column as decimal(20,2)."""
    c = F.col(x) if isinstance(x, str) else x
    return F.sum(c).cast("decimal(20,2)")


def thousands_money_text(x: Column) -> Column:
    """Money as text with comma thousands separators and two decimals: 1,234.50."""
    return F.format_number(x.cast("decimal(38,2)"), 2)


def two_decimals_text(x: Column) -> Column:
    """A number as text with exactly two decimals and no separators; NULL stays NULL."""
    return F.when(x.isNotNull(), F.format_string("%.2f", x))
