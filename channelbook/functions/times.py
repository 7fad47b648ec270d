"""Date and time arithmetic on timezone-naive timestamps, independent of the session time zone and DST."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelbook.functions.columns import ColumnOrName, to_column

_MICROSECOND = timedelta(microseconds=1)


def day_of(timestamp: ColumnOrName) -> Column:
    return to_column(timestamp).cast("date")


def week_of(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(day_of(timestamp), "week")


def whole_units(interval: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit``s in an interval, such as the difference between two timestamps."""
    return F.call_function("div", interval, F.lit(unit))


def in_units(interval: Column, unit: timedelta) -> Column:
    """Convert an interval to a fractional number of ``unit``s."""
    return whole_units(interval, _MICROSECOND) / (unit / _MICROSECOND)


def period_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing ``timestamp``. Rows with a null timestamp are dropped."""
    return F.window(to_column(timestamp), f"{duration // _MICROSECOND} microseconds")[
        "start"
    ]
