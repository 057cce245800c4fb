"""How complete metered output is, and when it became final."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattscore.config import DEFAULT_WINDOW, RunWindow
from wattscore.functions.numeric import finite, paired_order
from wattscore.functions.time import MICROS_PER_HOUR, epoch_micros, floor_div, hour_bucket, hour_bucket_start, ts_literal
from wattscore.operators.assets import active_meters
from wattscore.operators.quality import meter_validity_intervals
from wattscore.operators.unpack import unpack_capacity_slots, unpack_metered_readings


def _expected_meters(meter: DataFrame, meter_validity: DataFrame, window: RunWindow) -> DataFrame:
    """Active meters with a group and the stretches of window hours, ``first`` to ``last``, in which they are valid."""
    closed = meter_validity.where(F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull())
    hour_from = lambda at: -floor_div(-epoch_micros(at), MICROS_PER_HOUR)
    span = F.struct(
        F.greatest(hour_from("valid_from"), hour_from(ts_literal(window.start))).alias("first"),
        F.least(hour_from("valid_to") - 1, hour_bucket(ts_literal(window.end))).alias("last"))
    spans = meter_validity_intervals(closed).select("meter_id", span.alias("span")).where("span.first <= span.last").groupBy("meter_id").agg(
        F.collect_list("span").alias("spans"))
    return active_meters(meter).where(F.col("group_id").isNotNull()).select("meter_id", "group_id").join(spans, "meter_id")


def metered_completeness(metered_doc: DataFrame, meter: DataFrame, meter_validity: DataFrame, raw_series_doc: DataFrame,
                         window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """How many of a group's meters, and how much of its capacity, reported output in each hour.

    Expected are active meters that are valid in the hour, also if no document
    ever came from them; their number is a running sum over the ends of their
    validity, so a meter costs two rows and not one for each hour.  A meter
    without a capacity counts 0, and ``share`` is null without any capacity.
    """
    expected = _expected_meters(meter, meter_validity, window)
    ends = F.inline(F.flatten(F.transform("spans", lambda s: F.array(
        F.struct(s["first"].alias("hour"), F.lit(1).alias("meters")), F.struct((s["last"] + 1).alias("hour"), F.lit(-1).alias("meters"))))))
    by_hour = Window.partitionBy("group_id").orderBy("hour")
    changes = expected.select("group_id", ends).groupBy("group_id", "hour").agg(F.sum("meters").alias("meters"))
    steps = changes.select("group_id", "hour", F.sum("meters").over(by_hour).alias("expected_meters"), F.lead("hour").over(by_hour).alias("until"))
    counts = steps.where(F.col("expected_meters") > 0).select(
        "group_id", "expected_meters", F.explode(F.sequence("hour", F.col("until") - 1)).alias("hour"))

    value = F.col("value")
    capacity = unpack_capacity_slots(raw_series_doc, window).where(value.isNotNull() & ~F.isnan(value)).select(
        "meter_id", F.col("hour_ts").alias("ts"), value.alias("capacity"), F.lit(False).alias("reports"))
    readings = unpack_metered_readings(metered_doc, None).where(~F.isnan(value)).select(
        "meter_id", "ts", F.lit(None).cast("double").alias("capacity"), F.lit(True).alias("reports"))
    known = capacity.union(readings).groupBy("meter_id", "ts").agg(
        F.coalesce(F.max("capacity"), F.lit(0.0)).alias("capacity"), F.max("reports").alias("reports"))
    hour = hour_bucket("ts")
    sums = known.join(expected, "meter_id").where(F.exists("spans", lambda s: (s["first"] <= hour) & (hour <= s["last"]))).where(
        hour_bucket_start(hour) == F.col("ts")).groupBy("group_id", hour.alias("hour")).agg(
        F.count_if("reports").alias("reporting_meters"), F.sum("capacity").alias("expected_capacity"),
        F.sum(F.when(F.col("reports"), F.col("capacity")).otherwise(0.0)).alias("reporting_capacity"))
    return counts.join(sums, ["group_id", "hour"], "left").fillna(0, ["reporting_meters", "expected_capacity", "reporting_capacity"]).select(
        "group_id", hour_bucket_start("hour").alias("ts"), "expected_meters", "reporting_meters", "expected_capacity", "reporting_capacity",
        F.try_divide("reporting_capacity", "expected_capacity").alias("share"))


def metered_settlement(metered_doc: DataFrame, meter: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """When each group's output of a day became final, as late and corrected documents came in.

    A meter's output is that of its latest document so far, and the group's
    total moves with every document.  ``settled_at`` is the first arrival from
    which on the total stays within ``tolerance`` of the last ``output``; it is
    null if that is 0 or no document has a time.  Documents without a time
    count as there from the start.

    The running total of a day is summed within hours of arrival and over
    them, so the documents of a large group are never sorted in one task.
    """
    slots = F.flatten(F.transform("hours", lambda h: F.coalesce(h["slots"]["value"], F.array().cast("array<double>"))))
    energy = F.coalesce(F.aggregate(F.filter(slots, finite), F.lit(0.0), lambda total, v: total + v), F.lit(0.0))
    groups = active_meters(meter).where(F.col("group_id").isNotNull()).select("meter_id", "group_id")
    at_us = epoch_micros("last_modified")
    docs = metered_doc.select("meter_id", "day", "doc_id", "last_modified", energy.alias("energy")).join(groups, "meter_id")
    arrivals = Window.partitionBy("meter_id", "day").orderBy(F.col("last_modified").asc_nulls_first(), "doc_id")
    moves = docs.select(
        "group_id", "day", "meter_id", "last_modified", F.coalesce(floor_div(at_us, MICROS_PER_HOUR), F.lit(-(1 << 40))).alias("hour"),
        (F.col("energy") - F.coalesce(F.lag("energy").over(arrivals), F.lit(0.0))).alias("change"),
        F.lag("doc_id").over(arrivals).isNull().alias("first_of_meter"))
    per_time = moves.groupBy("group_id", "day", "hour", "last_modified").agg(
        F.sum("change").alias("change"), F.count_if("first_of_meter").alias("meters"))
    by_hour = Window.partitionBy("group_id", "day").orderBy("hour")
    hours = per_time.groupBy("group_id", "day", "hour").agg(F.sum("change").alias("moved"), F.sum("meters").alias("meters")).select(
        "group_id", "day", "hour", (F.sum("moved").over(by_hour) - F.col("moved")).alias("before"),
        F.sum("moved").over(Window.partitionBy("group_id", "day")).alias("output"))
    so_far = F.sum("change").over(Window.partitionBy("group_id", "day", "hour").orderBy("last_modified"))
    totals = per_time.join(hours, ["group_id", "day", "hour"]).withColumn("total", F.col("before") + so_far)
    far = lambda total: F.abs(total - F.col("output")) > F.lit(tolerance) * F.abs("output")
    # The last time that the total came near from afar; without one it was near from the first arrival on.
    came_near = ~far(F.col("total")) & far(F.col("total") - F.col("change"))
    return totals.groupBy("group_id", "day").agg(
        F.sum("meters").alias("meters"), F.first("output").alias("output"),
        F.coalesce(F.max(F.when(came_near, F.col("last_modified"))), F.min("last_modified")).alias("settled"),
    ).select("group_id", "day", "meters", "output", F.when(F.col("output") != 0, F.col("settled")).alias("settled_at"))
