"""Calendar arithmetic on dates and ``TIMESTAMP_NTZ`` values.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` first convert ``TIMESTAMP_NTZ`` values to the
session time zone, which shifts times that fall in a DST gap. These helpers avoid that conversion.
"""

from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName, as_column

Grain = Literal["hour", "day", "week", "month"]


def day_of(ts: ColumnOrName) -> Column:
    return as_column(ts).cast("date")


def floor_minutes(ts: ColumnOrName, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` since midnight."""
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    start_minute = minute_of_day - minute_of_day % minutes
    return day_of(ts).cast("timestamp_ntz") + F.make_dt_interval(mins=start_minute)


def period_start(ts: ColumnOrName, grain: Grain) -> Column:
    """Return the period start: a timestamp for hours, otherwise a date. Weeks start on Monday."""
    match grain:
        case "hour":
            return floor_minutes(ts, 60)
        case "day":
            return day_of(ts)
        case "week" | "month":
            return F.trunc(day_of(ts), grain)
    raise _invalid_grain_error(grain)


def periods_between(start: ColumnOrName, end: ColumnOrName, grain: Grain) -> Column:
    """Return the number of periods between two period starts."""
    match grain:
        case "hour":
            return (seconds_between(start, end) / 3600).cast("int")
        case "day":
            return F.datediff(end, start)
        case "week":
            return (F.datediff(end, start) / 7).cast("int")
        case "month":
            return month_number(end) - month_number(start)
    raise _invalid_grain_error(grain)


def period_number(start: ColumnOrName, grain: Grain) -> Column:
    """Return the sequential index of a period start, counted from the Unix epoch."""
    return periods_between(period_start(epoch(), grain), start, grain)


def add_periods(start: ColumnOrName, num_periods: ColumnOrName, grain: Grain) -> Column:
    match grain:
        case "hour":
            return as_column(start) + F.make_dt_interval(hours=num_periods)
        case "day":
            return F.date_add(start, num_periods)
        case "week":
            return F.date_add(start, as_column(num_periods) * 7)
        case "month":
            return F.add_months(start, num_periods)
    raise _invalid_grain_error(grain)


def month_number(day: ColumnOrName) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return F.year(day) * 12 + F.month(day)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating any fractional part."""
    return (as_column(end) - as_column(start)).cast("long")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return interval_micros(as_column(end) - as_column(start))


def interval_micros(interval: ColumnOrName) -> Column:
    return (as_column(interval).cast("decimal(18,6)") * 1_000_000).cast("long")


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def within_interval(
    first: ColumnOrName, second: ColumnOrName, tolerance: timedelta
) -> Column:
    """Check whether two timestamps differ by at most ``tolerance`` in either direction."""
    return F.abs(as_column(first) - as_column(second)) <= F.lit(tolerance)


def in_date_range(ts_col: str, start: date | None, end: date | None) -> Column:
    """Check whether the timestamp is in ``[start, end)``. ``None`` leaves that side unbounded."""
    after_start = (
        F.col(ts_col) >= F.lit(start).cast("timestamp_ntz") if start else F.lit(True)
    )
    before_end = (
        F.col(ts_col) < F.lit(end).cast("timestamp_ntz") if end else F.lit(True)
    )
    return after_start & before_end


def _invalid_grain_error(grain: str) -> ValueError:
    return ValueError(f"grain must be hour, day, week or month, not {grain!r}")
