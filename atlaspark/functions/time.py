"""Wall-clock time helpers for ``timestamp_ntz`` columns.

Spark's ``date_trunc`` works on session-zone timestamps: a wall-clock value
is converted to the session time zone first, which moves values that fall in
a daylight-saving gap.  These helpers build results from the value's own
fields, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """The wall-clock hour a ``timestamp_ntz`` value falls in."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def wall_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock value, computed
    from its own fields (``timestamp_diff`` and casts go through the
    session time zone)."""
    days = F.unix_date(F.to_date(ts)).cast("long")
    seconds = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return seconds * 1_000_000 + F.date_format(ts, "SSSSSS").cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock."""
    return wall_micros(end) - wall_micros(start)
