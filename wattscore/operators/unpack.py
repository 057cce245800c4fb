"""Unpack nested day documents into long time-series rows.

A day document holds ``hours`` (element ``h`` is hour ``h`` after ``day``),
each holding ``slots``.  Where a slot sits in time depends on the series:
declared slot length, a step inferred from the slot count, or the fixed
one-hour step of metered readings.  All variants explode with ``posexplode``
(zero-based; null or empty arrays give no rows) after the document filters
have been pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscore.config import (
    DEFAULT_WINDOW,
    TYPE_AVAILABILITY_DOC,
    TYPE_CAPACITY_DOC,
    TYPE_GRID_LIMIT_DOC,
    RunWindow,
)
from wattscore.functions.time import add_hours, ts_literal


def docs_in_window(docs: DataFrame, window: RunWindow, series_type: int | None = None,
                   real_meters: bool = False) -> DataFrame:
    """Documents of one series type whose ``day`` lies in the closed window."""
    cond = (F.col("day") >= ts_literal(window.start)) & (F.col("day") <= ts_literal(window.end))
    if series_type is not None:
        cond = cond & (F.col("series_type") == series_type)
    if real_meters:
        cond = cond & (F.col("meter_id") >= 0)
    return docs.where(cond)


def explode_hours(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per hour element: ``h`` (position), ``hour_ts`` and ``slots``."""
    return (
        docs.select(*keep, "day", F.posexplode("hours").alias("h", "hour_el"))
        .withColumn("hour_ts", add_hours("day", F.col("h")))
        .withColumn("slots", F.col("hour_el.slots"))
        .drop("hour_el")
    )


def explode_slots(hours: DataFrame, *keep: str) -> DataFrame:
    """One row per slot element of each hour: ``k`` (position) and ``slot``."""
    return hours.select(*keep, F.posexplode("slots").alias("k", "slot"))


def unpack_availability_slots(planned_doc: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Planned availability (%) per slot, any meter id, declared slot length.

    Rows whose value is null are dropped; NaN is kept.
    """
    docs = docs_in_window(planned_doc, window, TYPE_AVAILABILITY_DOC)
    hours = explode_hours(docs, "group_id", "meter_id", "slot_minutes")
    slots = explode_slots(hours, "group_id", "meter_id", "slot_minutes", "hour_ts")
    return (
        slots.select(
            "group_id", "meter_id", "hour_ts",
            F.timestamp_add("MINUTE", F.col("k") * F.col("slot_minutes"), F.col("hour_ts")).alias("ts"),
            F.col("slot.value").alias("value"),
        )
        .where(F.col("value").isNotNull())
    )


def unpack_capacity_slots(raw_series_doc: DataFrame, window: RunWindow = DEFAULT_WINDOW,
                          series_type: int = TYPE_CAPACITY_DOC) -> DataFrame:
    """Installed capacity (MW) per slot of real meters, declared slot length.

    Slots without a time (null slot length) are dropped; null values stay.
    """
    docs = docs_in_window(raw_series_doc, window, series_type, real_meters=True)
    hours = explode_hours(docs, "group_id", "meter_id", "series_type", "slot_minutes")
    slots = explode_slots(hours, "group_id", "meter_id", "series_type", "slot_minutes", "hour_ts")
    return (
        slots.select(
            "group_id", "meter_id", "series_type", "hour_ts",
            F.timestamp_add("MINUTE", F.col("k") * F.col("slot_minutes"), F.col("hour_ts")).alias("ts"),
            F.col("slot.value").alias("value"),
        )
        .where(F.col("ts").isNotNull())
    )


def inferred_step_offset_ms(k, n):
    """Millisecond offset of slot ``k`` in an hour split into ``n`` equal slots."""
    return F.round(k * F.lit(3_600_000.0) / n).cast("long")


def unpack_grid_limit_slots(planned_doc: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Grid-limit shares per slot of real meters; the step is 60 / slot count
    minutes, whatever the document declares.  Nulls are kept."""
    docs = docs_in_window(planned_doc, window, TYPE_GRID_LIMIT_DOC, real_meters=True)
    hours = explode_hours(docs, "group_id", "meter_id").withColumn("n", F.size("slots"))
    slots = explode_slots(hours, "group_id", "meter_id", "hour_ts", "n")
    return slots.select(
        "group_id", "meter_id", "hour_ts",
        F.timestamp_add("MILLISECOND", inferred_step_offset_ms(F.col("k"), F.col("n")), F.col("hour_ts")).alias("ts"),
        F.col("slot.value").alias("value"),
        F.col("slot.modified").alias("modified"),
    )


def metered_docs_since(metered_doc: DataFrame, since) -> DataFrame:
    """Metered documents of real meters changed at or after ``since``.

    ``since=None`` keeps every document, including those without a change
    time (a full refresh).
    """
    cond = F.col("meter_id") >= 0
    if since is not None:
        cond = cond & (F.col("last_modified") >= ts_literal(since))
    return metered_doc.where(cond)


def unpack_metered_readings(metered_doc: DataFrame, since=DEFAULT_WINDOW.since) -> DataFrame:
    """Metered energy (MWh) readings with the source's fixed one-hour step:
    slot ``k`` of hour ``h`` lands at ``day + (h + k)`` hours.  Null readings
    are dropped; NaN is kept."""
    docs = metered_docs_since(metered_doc, since)
    hours = docs.select("group_id", "meter_id", "day", F.posexplode("hours").alias("h", "hour_el"))
    slots = hours.select("group_id", "meter_id", "day", "h",
                         F.posexplode("hour_el.slots").alias("k", "slot"))
    return (
        slots.select(
            "group_id", "meter_id",
            add_hours("day", F.col("h") + F.col("k")).alias("ts"),
            F.col("slot.value").alias("value"),
        )
        .where(F.col("value").isNotNull())
    )
