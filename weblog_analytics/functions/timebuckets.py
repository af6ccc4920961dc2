"""UTC calendar and epoch-aligned buckets that do not depend on the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``;
these helpers work on the instant itself, so a job gives the same days, hours
and windows whatever zone the session was started in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket, aligned to 1970-01-01 UTC, that holds ``ts``."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_minute(ts: Column) -> Column:
    return floor_to_seconds(ts, 60)


def utc_hour(ts: Column) -> Column:
    return floor_to_seconds(ts, 3600)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    secs = F.unix_seconds(ts)
    return F.date_from_unix_date(((secs - F.pmod(secs, F.lit(86400))) / 86400).cast("int"))


def seconds_of(duration: str) -> int:
    """Length of a duration such as '30 seconds', '5 minutes', '1 hour' or '2 days' in seconds."""
    amount, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "sec": 1, "minute": 60, "min": 60, "hour": 3600, "day": 86400, "week": 604800}
    if unit not in scale:
        raise ValueError(f"unknown duration unit in {duration!r}")
    return int(amount) * scale[unit]
