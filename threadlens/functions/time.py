"""Time column functions over epoch seconds, independent of the session time zone.

Forum times are plain epoch seconds in UTC. Day and week buckets are computed
with integer arithmetic, so a job gives the same buckets whatever time zone the
caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC: the range a date can hold.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def lookback_cutoff(as_of: int, days: int) -> int:
    """The first second inside a look-back of ``days`` days ending at ``as_of``."""
    return int(as_of) - int(days) * SECONDS_PER_DAY


def _in_range(seconds: Column) -> Column:
    return seconds.between(_FIRST_SECOND, _LAST_SECOND)


def _unix_day(seconds: Column) -> Column:
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")


def next_utc_day(seconds: Column) -> Column:
    """The epoch second at which the UTC day holding ``seconds`` is over."""
    return (_unix_day(seconds) + 1).cast("long") * SECONDS_PER_DAY


def utc_day(seconds: Column) -> Column:
    """The UTC calendar day holding epoch second ``seconds``, as a DATE."""
    return F.when(_in_range(seconds), F.date_from_unix_date(_unix_day(seconds)))


def utc_week_start(seconds: Column) -> Column:
    """The Monday (UTC) of the week holding ``seconds``, as a DATE."""
    day = _unix_day(seconds)
    # 1970-01-01 was a Thursday: three days after a Monday.
    monday = day - F.pmod(day + F.lit(3), F.lit(7))
    return F.when(_in_range(seconds), F.date_from_unix_date(monday))


def utc_text(seconds: Column) -> Column:
    """Epoch seconds as "yyyy-MM-dd HH:mm:ss" in UTC; null for null input."""
    local = F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.when(_in_range(seconds), F.date_format(local, "yyyy-MM-dd HH:mm:ss"))


def broker_seconds(timestamp: Column) -> Column:
    """A broker TIMESTAMP as whole epoch seconds (sub-second part truncated)."""
    return F.unix_seconds(timestamp)
