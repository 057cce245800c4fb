"""Time arithmetic on ``timestamp_ntz`` columns holding UTC.

Spark refuses ``cast(long)`` and ``unix_seconds`` on ``timestamp_ntz``, and
``date_trunc`` turns it into a zoned timestamp.  These helpers use
``timestamp_add``/``timestamp_diff``, which keep the type and never consult
the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from text, ``datetime`` or ``date``."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value).replace("T", " ").rstrip("Z")
    return F.lit(text).cast("timestamp_ntz")


def _session_in_utc() -> bool:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    # The setting always has a value (the JVM zone when unset); a default
    # argument would be validated as a zone name and rejected.
    return spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC", "Z", "GMT", "Etc/GMT", "+00:00")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``.

    ``timestamp_diff`` reads a ``timestamp_ntz`` through the session time
    zone, which is exact only in UTC; in any other zone the value is built
    from calendar fields, which never consult a zone.
    """
    ts = _col(ts)
    if _session_in_utc():
        return F.timestamp_diff("MICROSECOND", ts_literal(EPOCH_TEXT), ts)
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(MICROS_PER_HOUR)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def floor_div(x: Column, n: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch, truncating sub-second parts downwards."""
    return floor_div(epoch_micros(ts), MICROS_PER_SECOND)


def hour_bucket(ts) -> Column:
    """Index of the UTC hour holding ``ts`` (hours since the epoch)."""
    return floor_div(epoch_micros(ts), MICROS_PER_HOUR)


def hour_bucket_start(bucket) -> Column:
    return F.timestamp_add("HOUR", _col(bucket), ts_literal(EPOCH_TEXT))


def add_hours(ts, hours) -> Column:
    return F.timestamp_add("HOUR", _col(hours) if not isinstance(hours, int) else F.lit(hours), _col(ts))


def add_minutes(ts, minutes) -> Column:
    return F.timestamp_add("MINUTE", _col(minutes) if not isinstance(minutes, int) else F.lit(minutes), _col(ts))


def add_millis(ts, millis) -> Column:
    return F.timestamp_add("MILLISECOND", _col(millis) if not isinstance(millis, int) else F.lit(millis), _col(ts))
