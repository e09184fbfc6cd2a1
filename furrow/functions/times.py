"""Calendar arithmetic on date and `timestamp_ntz` columns.

`date_trunc`, `timestampdiff` and `unix_timestamp` convert through the session time zone, so
daylight saving transitions affect their results. These functions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval, trunc


def day_of(ts_col: str) -> Column:
    """Return the calendar date of the named timestamp column."""
    return col(ts_col).cast("date")


def hour_of(ts_col: str) -> Column:
    """Truncate the named timestamp column to the hour."""
    return day_of(ts_col).cast("timestamp_ntz") + make_dt_interval(lit(0), hour(ts_col))


def week_of(date: Column) -> Column:
    """Truncate the date to the Monday of its week."""
    return trunc(date, "week")


def month_of(date: Column) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date, "month")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from `start` to `end`."""
    return (end - start).cast("interval minute").cast("bigint")


def arrival_delay() -> Column:
    """Return the delay from `reading_ts` to `received_at`; negative for future-dated readings."""
    return col("received_at") - col("reading_ts")
