"""Forecasts as they were known at each planning cutoff.

Providers deliver values for the same hour again and again.  The delivery log
keeps them all, so a forecast can be judged by what a planner had in hand: per
hour and horizon the value that was delivered last before the cutoff.  All
horizons come from one aggregation over the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattscore.config import DEFAULT_WINDOW, HORIZONS, TYPE_AVAILABILITY_DOC, RunWindow
from wattscore.functions.numeric import paired_order
from wattscore.functions.time import MICROS_PER_HOUR, epoch_micros, floor_div, ts_literal

_DAY = 24 * MICROS_PER_HOUR
#: Equal parts of the local day that the intraday horizons plan by.
SESSIONS = {"i2": 2, "i3": 3, "i4": 4}


def planning_days(planned_doc: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """UTC offset and day-ahead time of each group and UTC date, in milliseconds.

    Both are the largest that the availability documents of real meters name;
    dates that lack one of them are left out.
    """
    date = F.to_date("day")
    docs = planned_doc.where(
        (F.col("series_type") == TYPE_AVAILABILITY_DOC) & (F.col("meter_id") >= 0)
        & (date >= F.to_date(ts_literal(window.start))) & (date <= F.to_date(ts_literal(window.end))))
    return docs.groupBy("group_id", date.alias("date")).agg(
        F.max("utc_offset_ms").cast("long").alias("offset_ms"), F.max("day_ahead_ms").cast("long").alias("lat_ms"),
    ).where(F.col("offset_ms").isNotNull() & F.col("lat_ms").isNotNull())


def _cutoffs(ts_us: Column) -> dict[str, Column]:
    """The latest delivery that counts for each horizon, in epoch microseconds."""
    offset = F.col("offset_ms") * F.lit(1000)
    midnight = floor_div(ts_us + offset, _DAY) * F.lit(_DAY) - offset
    day_ahead = midnight - F.lit(_DAY) + F.col("lat_ms") * F.lit(1000)
    cutoffs = {"baf": ts_us, "da": day_ahead}
    for horizon, parts in SESSIONS.items():
        session = floor_div(ts_us - midnight, _DAY // parts)
        cutoffs[horizon] = F.when(session == 0, day_ahead).otherwise(midnight + session * F.lit(_DAY // parts))
    return cutoffs


def known_forecasts(forecast_delivery: DataFrame, planned_doc: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """One row per forecast key and hour of the window with the value known at each horizon's cutoff.

    ``baf``, ``da``, ``i2``, ``i3`` and ``i4`` are the values, and
    ``cutoff_X`` and ``delivered_X`` when they had to be and were delivered.
    The latest delivery up to the cutoff counts, of two at one time that with
    the higher id, even if its value is null.  Without one the horizon is
    null; keys without any are left out, and so are deliveries without a time.
    """
    deliveries = forecast_delivery.where(
        (F.col("ts") >= ts_literal(window.start)) & (F.col("ts") <= ts_literal(window.end)) & F.col("delivered").isNotNull())
    rows = deliveries.withColumn("date", F.to_date("ts")).join(planning_days(planned_doc, window), ["group_id", "date"]).select(
        "group_id", "ts", "provider_id", "forecast_type", "offset_ms", "lat_ms", "value", "delivered",
        epoch_micros("ts").alias("ts_us"), epoch_micros("delivered").alias("delivered_us"), "delivery_id")
    rows = rows.withColumn("order", paired_order(F.col("delivered_us"), F.col("delivery_id")))
    picks = []
    for horizon, cutoff in _cutoffs(F.col("ts_us")).items():
        in_time = F.col("delivered_us") <= cutoff
        picks += [F.max_by("value", F.when(in_time, F.col("order"))).alias(horizon), F.max(F.when(in_time, F.col("delivered"))).alias(f"delivered_{horizon}")]
    known = rows.groupBy("group_id", "ts", "provider_id", "forecast_type", "ts_us", "offset_ms", "lat_ms").agg(*picks)
    at = lambda micros: F.timestamp_add("MICROSECOND", micros, ts_literal("1970-01-01 00:00:00"))
    return known.where(F.coalesce(*[f"delivered_{h}" for h in HORIZONS]).isNotNull()).select(
        "group_id", "ts", "provider_id", "forecast_type", *HORIZONS, *[f"delivered_{h}" for h in HORIZONS],
        *[at(cutoff).alias(f"cutoff_{h}") for h, cutoff in _cutoffs(F.col("ts_us")).items()])


def forecast_as_known(forecast_delivery: DataFrame, planned_doc: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """The known forecasts with one row per horizon that has a delivery."""
    horizons = F.array(*[F.struct(
        F.lit(h).alias("horizon"), F.col(f"cutoff_{h}").alias("cutoff"), F.col(f"delivered_{h}").alias("delivered"), F.col(h).alias("value"))
        for h in HORIZONS])
    return known_forecasts(forecast_delivery, planned_doc, window).select(
        "group_id", "ts", "provider_id", "forecast_type", F.inline(horizons)).where(F.col("delivered").isNotNull())
