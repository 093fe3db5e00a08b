"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thesisflow.functions.text import col_or


def us_date(c: Column | str) -> Column:
    """Read ``mm/dd/yyyy`` by character position; NULL when empty or invalid."""
    c = col_or(c)
    iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"),
                   F.substring(c, 4, 2))
    return F.when(F.length(c) == 10, F.try_to_date(iso, "yyyy-MM-dd"))


def add_months_rolling(d: Column | str, months: Column | int) -> Column:
    """Add months keeping the day number; an overflowing day rolls forward.

    2019-08-31 plus 6 months is 2020-03-02 (not the clamped 2020-02-29).
    """
    d = col_or(d)
    m = months if isinstance(months, Column) else F.lit(months)
    return F.date_add(F.add_months(F.trunc(d, "MM"), m), F.dayofmonth(d) - 1)


def iso_date(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd`` text as a date; NULL when it is not a valid date."""
    return F.try_to_date(col_or(c), "yyyy-MM-dd")


def day_range(ts: Column | str, day) -> Column:
    """``ts`` falls on calendar ``day``, written as a half-open range."""
    ts = col_or(ts)
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    return (ts >= start) & (ts < end)


def before_day_end(ts: Column | str, day) -> Column:
    """``ts`` is on or before calendar ``day``."""
    ts = col_or(ts)
    return ts < F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
