"""Hourly asset series: capacity, grid limit, metered output and meter sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscore.config import (
    ACTIVE_STATUSES,
    DEFAULT_WINDOW,
    TYPE_CAPACITY_DOC,
    TYPE_GRID_LIMIT_DOC,
    RunWindow,
)
from wattscore.functions.time import add_hours, floor_div
from wattscore.operators.unpack import (
    docs_in_window,
    explode_hours,
    unpack_metered_readings,
)


def active_meters(meter: DataFrame) -> DataFrame:
    """Real (non-negative id), active meter points with their group."""
    return meter.where(F.col("status").isin(*ACTIVE_STATUSES) & (F.col("meter_id") >= 0)).select(
        "meter_id", "group_id", "status")


def active_meter_ids(meter: DataFrame) -> DataFrame:
    return meter.where(F.col("status").isin(*ACTIVE_STATUSES)).select("meter_id")


def group_attributes(meter: DataFrame) -> DataFrame:
    """Distinct country, client and class labels of each group's active
    meters, each followed by a bar; a null label stays null."""
    bar = F.lit("|")
    return (
        meter.where(F.col("status").isin(*ACTIVE_STATUSES))
        .select(
            "group_id",
            F.concat("country", bar).alias("country"),
            F.concat("client", bar).alias("client"),
            F.concat("meter_class", bar).alias("meter_class"),
        )
        .distinct()
    )


def meter_capacity_hourly(raw_series_doc: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Peak slot capacity per meter and hour across its documents.

    Each document hour is pre-reduced with ``array_max`` (nulls skipped, NaN
    largest) so only hours, not slots, are shuffled.  Hours without slots or
    without a declared slot length have no slot times and give no row.
    """
    docs = docs_in_window(raw_series_doc, window, TYPE_CAPACITY_DOC, real_meters=True)
    hours = explode_hours(docs, "group_id", "meter_id", "series_type", "slot_minutes")
    return hours.where(
        F.col("slot_minutes").isNotNull() & (F.size("slots") > 0)
    ).select(
        "group_id", "meter_id", "series_type",
        F.col("hour_ts").alias("ts"),
        F.array_max("slots.value").alias("value"),
    ).groupBy("group_id", "meter_id", "series_type", "ts").agg(F.max("value").alias("value"))


def validity_steps(meter_validity: DataFrame) -> DataFrame:
    """One row per meter with the times at which its number of valid rows changes.

    ``steps`` lists each time and the change.  Rows with a null bound or
    without any duration count nowhere.  However far an interval reaches it
    has two ends, and a join on the meter replaces one on ranges.
    """
    ends = F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("rows")), F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("rows")))
    return (
        meter_validity.where(F.col("valid_from") < F.col("valid_to")).select("meter_id", F.inline(ends))
        .groupBy("meter_id", "at").agg(F.sum("rows").alias("rows")).where(F.col("rows") != 0)
        .groupBy("meter_id").agg(F.collect_list(F.struct("at", "rows")).alias("steps"))
    )


def valid_rows(ts) -> F.Column:
    """How many validity rows cover ``ts``, from the ``steps`` of its meter."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.aggregate("steps", F.lit(0).cast("long"), lambda rows, step: rows + F.when(step["at"] <= ts, step["rows"]).otherwise(0))


def group_capacity(raw_series_doc: DataFrame, meter_validity: DataFrame,
                   window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Installed capacity per group and hour, counting each meter once per
    validity row with ``valid_from <= ts < valid_to`` (open ends never match).

    Documents meet the validity of their meter and stay one row per UTC day,
    with a column for each hour, until the meters of a group are summed.
    """
    docs = docs_in_window(raw_series_doc, window, TYPE_CAPACITY_DOC, real_meters=True).where(
        F.col("slot_minutes").isNotNull() & (F.size("hours") > 0))
    valid = docs.join(validity_steps(meter_validity), "meter_id", "inner").withColumn(
        "changes", F.filter("steps", lambda step: (step["at"] > F.col("day")) & (step["at"] <= add_hours("day", F.size("hours")))))
    # Validity seldom changes within a document; only then it is counted hour by hour.
    valid = valid.withColumn("rows", valid_rows("day")).where((F.col("rows") > 0) | (F.size("changes") > 0))

    def peak(hour, h):
        rows = F.when(F.size("changes") == 0, F.col("rows")).otherwise(valid_rows(add_hours("day", h)))
        return F.when((F.size(hour["slots"]) > 0) & (rows > 0), F.named_struct(F.lit("value"), F.array_max(hour["slots"]["value"]) * rows))

    before = F.hour("day")
    days = valid.select(
        "group_id", "meter_id", "series_type", "day", before.alias("before"), F.transform("hours", peak).alias("peaks"),
        F.explode(F.sequence(F.lit(0), floor_div(before + F.size("hours") - 1, 24).cast("int"))).alias("later"),
    ).withColumn("start", add_hours("day", F.col("later") * 24 - F.col("before")))
    at = [F.get("peaks", F.col("later") * 24 + h - F.col("before")) for h in range(24)]
    known = sum((F.when(peak.isNotNull(), 1 << h).otherwise(0) for h, peak in enumerate(at)), F.lit(0))
    columns = [f"h{h}" for h in range(24)]
    per_meter = days.select(
        "group_id", "meter_id", "series_type", "start", known.alias("known"), *[peak["value"].alias(c) for c, peak in zip(columns, at)],
    ).groupBy("group_id", "meter_id", "series_type", "start").agg(F.bit_or("known").alias("known"), *[F.max(c).alias(c) for c in columns])
    per_group = per_meter.groupBy("group_id", "start").agg(F.bit_or("known").alias("known"), *[F.sum(c).alias(c) for c in columns])
    hours = per_group.select("group_id", "start", "known", F.posexplode(F.array(*columns)).alias("h", "capacity"))
    # Documents that begin between full hours of the clock have group-hours of their own.
    return hours.where(F.getbit("known", F.col("h")) == 1).select("group_id", add_hours("start", F.col("h")).alias("ts"), "capacity")


def grid_limit(planned_doc: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Hourly grid export limit per group: the sum of the limit shares of all
    slots of its real meters.  Null slots are skipped and an hour whose slots
    are all null counts 0; NaN propagates."""
    docs = docs_in_window(planned_doc, window, TYPE_GRID_LIMIT_DOC, real_meters=True)
    hours = explode_hours(docs, "group_id").where(F.size("slots") > 0)
    hour_sum = F.aggregate(
        "slots", F.lit(0.0),
        lambda acc, slot: F.when(slot["value"].isNull(), acc).otherwise(acc + slot["value"]),
    )
    return (
        hours.select("group_id", F.col("hour_ts").alias("ts"), hour_sum.alias("value"))
        .groupBy("group_id", "ts")
        .agg(F.sum("value").alias("grid_limit"))
    )


def _active_readings(metered_doc: DataFrame, meter: DataFrame, since) -> DataFrame:
    readings = unpack_metered_readings(metered_doc, since)
    return readings.join(active_meter_ids(meter), "meter_id", "left_semi")


def meter_hourly_output(metered_doc: DataFrame, meter: DataFrame, since=DEFAULT_WINDOW.since) -> DataFrame:
    """Hourly metered output per active meter, before the group roll-up."""
    return _active_readings(metered_doc, meter, since).groupBy("group_id", "meter_id", "ts").agg(
        F.sum("value").alias("metered"))


def metered_output(metered_doc: DataFrame, meter: DataFrame, since=DEFAULT_WINDOW.since) -> DataFrame:
    """Hourly metered output per group from active meters' documents changed
    since ``since``; re-delivered documents are all summed."""
    return _active_readings(metered_doc, meter, since).groupBy("group_id", "ts").agg(
        F.sum("value").alias("metered"))
