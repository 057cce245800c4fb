"""The revision log as a history of plans, and plants held against their plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattscore.config import DEFAULT_WINDOW, RunWindow
from wattscore.functions.numeric import finite
from wattscore.functions.time import add_hours, hour_bucket_start
from wattscore.operators.analytics import plan_candidates
from wattscore.operators.quality import latest_metered_document
from wattscore.operators.unpack import explode_hours, unpack_capacity_slots

#: Later than any revision.
_EVER = "9999-12-31 23:59:59.999999"


def plan_history(availability_event: DataFrame, series_definition: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """What was planned for each meter-hour, from when to when it was known.

    A plan is known from its change until the next one, ``known_to``, which is
    null for the last; so the rows with ``known_from <= T < known_to`` are the
    plan as known at ``T``.  Of changes at one time that with the highest
    event id counts.  Changes are ordered within a meter-hour, so a series
    that is revised all day spreads over as many keys as it has hours.
    """
    covered = plan_candidates(availability_event, series_definition, _EVER, window).select(
        "meter_id", F.explode(F.sequence("first", "last")).alias("hour"), "modified", "event_id", "value")
    # One sort serves the choice between changes at one time and the order of changes.
    following = F.lead("modified").over(Window.partitionBy("meter_id", "hour").orderBy("modified", "event_id"))
    changes = covered.withColumn("known_to", following).where(F.col("known_to").isNull() | (F.col("known_to") > F.col("modified")))
    return changes.select("meter_id", hour_bucket_start("hour").alias("ts"), F.col("modified").alias("known_from"),
                          "known_to", "value", "event_id")


def _measured(value: Column) -> Column:
    return F.filter(value, finite)


def latest_hourly_output(metered_doc: DataFrame) -> DataFrame:
    """Output of each meter and hour by the last delivery of each day document.

    Hour ``h`` of a document starts ``h`` hours after its day and counts the
    sum of its finite slots; hours without one are left out.
    """
    last = latest_metered_document(metered_doc).select("doc_id")
    values = _measured(F.col("slots.value"))
    hours = explode_hours(metered_doc.join(last, "doc_id", "left_semi"), "meter_id").select(
        "meter_id", F.col("hour_ts").alias("ts"), F.aggregate(values, F.lit(0.0), lambda total, v: total + v).alias("output"), F.size(values).alias("n"))
    return hours.where(F.col("n") > 0).groupBy("meter_id", "ts").agg(F.sum("output").alias("output"))


def outage_compliance(plan: DataFrame, metered_doc: DataFrame, raw_series_doc: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Planned outages as unbroken stretches of hours, with the hours in which the plant produced more than allowed.

    ``plan`` is the current plan per meter and hour.  An hour with less than
    100 % is an outage hour; hours that follow each other form one outage,
    whatever their values.  In an hour with measured output and a capacity the
    plant may produce the planned share of the capacity.  ``excess`` sums the
    output beyond that.  Outages without such hours stay, with zeros.
    """
    outage = plan.where(F.col("value") < 100).select("meter_id", "ts", "value")
    capacity = unpack_capacity_slots(raw_series_doc, window).where(finite("value")).groupBy("meter_id", F.col("hour_ts").alias("ts")).agg(
        F.max("value").alias("capacity"))
    rows = outage.join(latest_hourly_output(metered_doc), ["meter_id", "ts"], "left").join(capacity, ["meter_id", "ts"], "left")
    # Hours in a row keep their distance to their rank; a meter has at most one row for each hour of the window.
    rank = F.row_number().over(Window.partitionBy("meter_id").orderBy("ts"))
    over = F.col("output") - F.col("capacity") * F.col("value") / F.lit(100.0)
    return rows.withColumn("stretch", F.timestamp_add("HOUR", -rank, F.col("ts"))).groupBy("meter_id", "stretch").agg(
        F.min("ts").alias("started"), add_hours(F.max("ts"), 1).alias("ended"), F.min("value").alias("lowest_value"),
        F.count(over).alias("measured_hours"), F.count_if(F.coalesce(over > 0, F.lit(False))).alias("breach_hours"),
        F.coalesce(F.sum(F.when(over > 0, over)), F.lit(0.0)).alias("excess"),
    ).drop("stretch")
