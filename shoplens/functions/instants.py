"""Converting between UTC wall-clock timestamps and instants without the session time zone.

Spark has two timestamp types: ``timestamp_ntz`` (a wall-clock reading) and
``timestamp`` (an instant, shown in the session zone). Casting between them
goes through the session zone, so these helpers go through epoch
microseconds instead: a UTC reading maps to the same instant in every
session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions._cols import as_col


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_reading_to_instant(ts_ntz: Column | str) -> Column:
    """The instant of a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), as_col(ts_ntz)))


def instant_to_utc_reading(ts: Column | str) -> Column:
    """The UTC wall-clock ``timestamp_ntz`` of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_col(ts)), _epoch_ntz())


def truncate_to_hour(ts_ntz: Column | str) -> Column:
    """The start of the hour of a ``timestamp_ntz``, computed from its fields.

    ``date_trunc`` goes through the session time zone, which moves readings
    that fall in a daylight-saving gap of that zone; building the hour from
    the reading's own fields does not.
    """
    t = as_col(ts_ntz)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
