"""Bringing the published report up to date day by day.

What changed is kept as a table of groups and UTC days.  It filters the
inputs, so days that lie a month apart cost two days and not the month, and
all of them are replaced in one commit.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattscore.config import DEFAULT_WINDOW, TYPE_AVAILABILITY_DOC, TYPE_AVAILABILITY_EVENT, RunWindow
from wattscore.functions.time import add_hours, ts_literal
from wattscore.operators.assets import active_meters
from wattscore.plans.publish import ReportTable
from wattscore.plans.report import ReportInputs, accuracy_report
from wattscore.session import stored


def days_of_documents(metered_doc: DataFrame, meter: DataFrame, since=None) -> DataFrame:
    """``group_id`` and ``date`` that metered documents changed at or after ``since`` can affect.

    A document of an active meter affects its own day and the day of each of
    its slots, which may reach into the next.  Without ``since`` all documents
    count, also those without a change time.
    """
    changed = metered_doc if since is None else metered_doc.where(F.col("last_modified") >= ts_literal(since))
    slots = F.transform("hours", lambda hour, h: F.coalesce(
        F.transform(hour["slots"], lambda _, k: F.to_date(add_hours("day", h + k))), F.array().cast("array<date>")))
    dates = F.concat(F.array(F.to_date("day")), F.coalesce(F.flatten(slots), F.array().cast("array<date>")))
    return changed.join(active_meters(meter).select("meter_id"), "meter_id", "left_semi").select(
        "group_id", F.explode(F.array_distinct(dates)).alias("date")).distinct()


def days_of_forecasts(forecast: DataFrame) -> DataFrame:
    """``group_id`` and ``date`` of forecasts."""
    return forecast.select("group_id", F.to_date("ts").alias("date")).distinct()


def days_of_revisions(availability_event: DataFrame, series_definition: DataFrame, planned_doc: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """``group_id`` and ``date`` whose availability plan revisions can change: all of their reference intervals, within the window."""
    defs = series_definition.where(F.col("series_type") == TYPE_AVAILABILITY_EVENT).select("series_id", "meter_id")
    groups = planned_doc.where(F.col("series_type") == TYPE_AVAILABILITY_DOC).select("meter_id", "group_id").distinct()
    first = F.to_date(F.greatest(F.least("valid_from", "ref_from"), ts_literal(window.start)))
    last = F.to_date(F.least(F.greatest("valid_to", "ref_to"), ts_literal(window.end)))
    spans = availability_event.join(defs, "series_id").select("meter_id", first.alias("first"), last.alias("last")).where("first <= last").distinct()
    return spans.join(groups, "meter_id").select("group_id", F.explode(F.sequence("first", "last")).alias("date")).distinct()


def _reaching(docs: DataFrame, days: DataFrame, hours: Column) -> DataFrame:
    """The documents that hold an hour of one of their group's ``days``; ``hours`` is how far they reach."""
    by_group = days.groupBy("group_id").agg(F.collect_set("date").alias("dates"))
    span = F.sequence(F.to_date("day"), F.to_date(add_hours("day", F.greatest(hours, F.lit(0)))))
    return docs.join(by_group, "group_id").where(F.arrays_overlap(span, "dates")).drop("dates")


def report_of_days(inputs: ReportInputs, days: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """The rows of the full report that lie in ``days``, computed from the inputs of these days only.

    All metered documents of a day count, whenever they changed.
    """
    on_days = inputs.forecast.withColumn("date", F.to_date("ts")).join(days, ["group_id", "date"], "left_semi").drop("date")
    last_hour = F.size("hours") - 1
    last_slot = F.coalesce(F.array_max(F.transform("hours", lambda hour: F.size(hour["slots"]))), F.lit(0))
    return accuracy_report(replace(
        inputs, forecast=on_days, planned_doc=_reaching(inputs.planned_doc, days, last_hour), raw_series_doc=_reaching(inputs.raw_series_doc, days, last_hour),
        metered_doc=_reaching(inputs.metered_doc, days, last_hour + last_slot)), window.with_since(None))


def restate_days(table: ReportTable, inputs: ReportInputs, days: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> bool:
    """Recompute the report for ``days`` and replace their published rows in one commit.

    Only rows within the closed window are replaced; everything else stays,
    and a second run changes nothing.  Returns whether there was a day to restate.
    """
    start, end = ts_literal(window.start), ts_literal(window.end)
    known = stored(days.where(F.col("date").between(F.to_date(start), F.to_date(end))), "changed-days")
    dates = [r.date for r in known.select("date").distinct().collect()]  # at most the days of the window
    if not dates:
        return False
    touched = known.withColumn("touched", F.lit(True))

    def stage():
        current = table.manifest()
        # Every file holds one day, so this filter leaves the other days unread.
        published = table.read().withColumn("date", F.to_date("ts")).where(F.col("date").isin(dates)).join(touched, ["group_id", "date"], "left")
        kept = published.where(F.col("touched").isNull() | ~F.col("ts").between(start, end))
        rows = table.prepared(report_of_days(inputs, known, window)).unionByName(kept.drop("touched", "date"))
        return table.stage(rows, "restate_days", [str(date) for date in dates], current=current)

    table.run(stage)
    return True
