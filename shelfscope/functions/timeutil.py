"""Zone-free arithmetic on ``timestamp_ntz`` columns (wall-clock times with no time zone).

Spark's ``date_trunc`` and casts to ``timestamp`` read the session time zone;
these helpers never do, so results do not depend on where a job runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal holding exactly ``value``'s wall-clock time."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time read as UTC."""
    day = F.unix_date(F.to_date(ts)).cast("long")
    return day * 86400 + F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60 + \
        F.floor(F.second(ts)).cast("long")


def floor_hour(ts: Column) -> Column:
    """The whole hour at or before ``ts``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def ceil_hour(ts: Column) -> Column:
    """The whole hour at or after ``ts``."""
    fl = floor_hour(ts)
    return F.when(fl == ts, fl).otherwise(fl + F.expr("INTERVAL 1 HOUR"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock time read as UTC."""
    day = F.unix_date(F.to_date(ts)).cast("long")
    whole = day * 86400 + F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60
    return whole * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def as_instant(ts: Column) -> Column:
    """The ``timestamp`` instant of a wall-clock time read as UTC (watermarks need this type)."""
    return F.timestamp_micros(epoch_micros(ts))
