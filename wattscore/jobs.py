"""Runnable jobs: each takes a session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns its result DataFrame with
the default run parameters of ``wattscore.config``.

Jobs that write (publishing, exports, streams) keep their output below the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscore.config import ADJUSTED_HORIZONS, DEFAULT_AS_OF, DEFAULT_WINDOW, RunWindow
from wattscore.operators import analytics, assets, availability, completeness, deliveries, plan_log, quality, scoring, skill, unpack
from wattscore.plans import report as report_plan
from wattscore.plans.publish import export_by_day, restatement_diff
from wattscore.session import run_folder, stored
from wattscore.sources.tables import Tables, read_table
from wattscore.streaming import jobs as streams


def _inputs(spark: SparkSession, root: str) -> report_plan.ReportInputs:
    return report_plan.ReportInputs.from_folder(spark, root)


def _report(spark: SparkSession, root: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    return report_plan.accuracy_report(_inputs(spark, root), window)


# ------------------------------------------------------------------ report
def accuracy_report(spark: SparkSession, root: str, observed: dict | None = None) -> DataFrame:
    """The report of the default window.

    Its evaluation also counts the rows of every stage; ``observed`` takes
    the counters, by stage.
    """
    return report_plan.report_stages(_inputs(spark, root), observe={} if observed is None else observed).report


def accuracy_report_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, DEFAULT_WINDOW.with_since(None))


def forecast_as_known(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return deliveries.forecast_as_known(t.forecast_delivery, t.values("planned_doc"))


def accuracy_as_known(spark: SparkSession, root: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """The report with each forecast as it was known at its horizon's cutoff."""
    t = Tables(spark, root)
    known = deliveries.known_forecasts(t.forecast_delivery, t.values("planned_doc"), window)
    return report_plan.accuracy_report(replace(_inputs(spark, root), forecast=known), window)


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    return report_plan.report_stages(_inputs(spark, root)).errors


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return report_plan.stage_counts(spark, _inputs(spark, root))


def report_preview(spark: SparkSession, root: str) -> DataFrame:
    return report_plan.report_preview(_report(spark, root))


def report_export_by_day(spark: SparkSession, root: str) -> DataFrame:
    path = run_folder(spark, "report_export_by_day")
    export_by_day(_report(spark, root), path, DEFAULT_WINDOW)
    return spark.read.parquet(path)


def report_restatement_diff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return restatement_diff(t.accuracy_published, _report(spark, root), DEFAULT_WINDOW.start, DEFAULT_WINDOW.end)


# ------------------------------------------------------------ availability
def forecast_window(spark: SparkSession, root: str) -> DataFrame:
    return scoring.forecast_window(Tables(spark, root).forecast)


def unpack_availability_slots(spark: SparkSession, root: str) -> DataFrame:
    return unpack.unpack_availability_slots(Tables(spark, root).values("planned_doc"))


def unpack_capacity_slots(spark: SparkSession, root: str) -> DataFrame:
    return unpack.unpack_capacity_slots(Tables(spark, root).values("raw_series_doc"))


def unpack_grid_limit_slots(spark: SparkSession, root: str) -> DataFrame:
    return unpack.unpack_grid_limit_slots(Tables(spark, root).planned_doc)


def unpack_metered_readings(spark: SparkSession, root: str) -> DataFrame:
    return unpack.unpack_metered_readings(Tables(spark, root).values("metered_doc"))


def cutoff_calendar(spark: SparkSession, root: str) -> DataFrame:
    return availability.cutoff_calendar(Tables(spark, root).values("planned_doc"))


def event_envelopes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return availability.event_envelopes(t.availability_event, t.series_definition)


def match_events(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return availability.match_events(t.values("planned_doc"), t.availability_event, t.series_definition)


def availability_as_of(spark: SparkSession, root: str, cutoff: str = "da", band: int = 1) -> DataFrame:
    t = Tables(spark, root)
    return availability.availability_as_of(t.values("planned_doc"), t.availability_event, t.series_definition, cutoff, band)


def availability_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return availability.availability_by_horizon(t.values("planned_doc"), t.availability_event, t.series_definition)


def actual_availability(spark: SparkSession, root: str) -> DataFrame:
    return availability.actual_availability(Tables(spark, root).values("planned_doc"))


def adjust_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return report_plan.report_stages(_inputs(spark, root)).adjusted


def cap_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return report_plan.report_stages(_inputs(spark, root)).capped


def meter_plan_as_of(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.meter_plan_as_of(t.availability_event, t.series_definition, DEFAULT_AS_OF)


def plan_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plan_log.plan_history(t.availability_event, t.series_definition)


def outage_compliance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    plan = analytics.meter_plan_as_of(t.availability_event, t.series_definition, "9999-12-31 23:59:59")
    return plan_log.outage_compliance(plan, t.values("metered_doc"), t.values("raw_series_doc"))


def planned_unavailability(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    plan = analytics.meter_plan_as_of(t.availability_event, t.series_definition, DEFAULT_AS_OF)
    return analytics.planned_unavailability(plan, t.meter)


def planned_vs_actual_availability(spark: SparkSession, root: str) -> DataFrame:
    return analytics.planned_vs_actual_availability(availability_by_horizon(spark, root))


# ------------------------------------------------------------------ assets
def active_meters(spark: SparkSession, root: str) -> DataFrame:
    return assets.active_meters(Tables(spark, root).meter)


def group_attributes(spark: SparkSession, root: str) -> DataFrame:
    return assets.group_attributes(Tables(spark, root).meter)


def meter_capacity_hourly(spark: SparkSession, root: str) -> DataFrame:
    return assets.meter_capacity_hourly(Tables(spark, root).values("raw_series_doc"))


def group_capacity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return assets.group_capacity(t.values("raw_series_doc"), t.meter_validity)


def grid_limit(spark: SparkSession, root: str) -> DataFrame:
    return assets.grid_limit(Tables(spark, root).values("planned_doc"))


def metered_output(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return assets.metered_output(t.values("metered_doc"), t.meter)


def meter_hourly_output(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return assets.meter_hourly_output(t.values("metered_doc"), t.meter)


def metered_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return completeness.metered_completeness(t.values("metered_doc"), t.meter, t.meter_validity, t.values("raw_series_doc"))


def metered_settlement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return completeness.metered_settlement(t.values("metered_doc"), t.meter)


def capacity_factor_hourly(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.capacity_factor_hourly(
        assets.metered_output(t.values("metered_doc"), t.meter), assets.group_capacity(t.values("raw_series_doc"), t.meter_validity))


def grid_cap_loss(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stages = report_plan.report_stages(_inputs(spark, root))
    return analytics.grid_cap_loss(stages.adjusted, assets.grid_limit(t.values("planned_doc")))


# ----------------------------------------------------------------- quality
def validate_day_documents(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of every document; the documents are written apart by their
    outcome, failing ones with their reason, and the counts per source and
    reason next to them."""
    t = Tables(spark, root)
    base = run_folder(spark, "validate_day_documents")
    verdicts = [quality.route_documents(getattr(t, source), source, has_step, f"{base}/{source}")
                for source, has_step in (("planned_doc", True), ("raw_series_doc", True), ("metered_doc", False))]
    every = verdicts[0].unionByName(verdicts[1]).unionByName(verdicts[2])
    every.groupBy("source", "reason").agg(F.count("*").alias("documents")).write.parquet(f"{base}/counts")
    return every


def latest_document_per_key(spark: SparkSession, root: str) -> DataFrame:
    changes_only = ("modified",)
    return quality.latest_document_per_key(read_table(spark, root, "planned_doc", changes_only),
                                           read_table(spark, root, "raw_series_doc", changes_only))


def latest_metered_document(spark: SparkSession, root: str) -> DataFrame:
    return quality.latest_metered_document(Tables(spark, root).metered_doc)


def late_metered_documents(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_metered_documents(Tables(spark, root).metered_doc)


def orphan_documents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.orphan_documents(t.planned_doc, t.raw_series_doc, t.metered_doc, t.meter)


def group_mismatch_documents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.group_mismatch_documents(t.planned_doc, t.raw_series_doc, t.metered_doc, t.meter)


def overlapping_validity(spark: SparkSession, root: str) -> DataFrame:
    return quality.overlapping_validity(Tables(spark, root).meter_validity)


def meter_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    return quality.meter_validity_intervals(Tables(spark, root).meter_validity)


def missing_metered_hours(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.missing_metered_hours(t.forecast, assets.metered_output(t.values("metered_doc"), t.meter))


def duplicate_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_forecasts(Tables(spark, root).forecast)


def event_quality_issues(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.event_quality_issues(t.availability_event, t.series_definition)


def revision_ties(spark: SparkSession, root: str) -> DataFrame:
    return quality.revision_ties(Tables(spark, root).availability_event)


def revision_churn(spark: SparkSession, root: str) -> DataFrame:
    return quality.revision_churn(Tables(spark, root).availability_event)


def heavy_revision_series(spark: SparkSession, root: str) -> DataFrame:
    return quality.heavy_revision_series(Tables(spark, root).availability_event)


# --------------------------------------------------------------- analytics
def provider_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.provider_error_summary(_report(spark, root))


def provider_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analytics.provider_ranking(provider_error_summary(spark, root))


def daily_error_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_error_rollup(_report(spark, root))


def accuracy_by_client(spark: SparkSession, root: str) -> DataFrame:
    return analytics.accuracy_by_client(_report(spark, root), Tables(spark, root).meter)


def horizon_skill(spark: SparkSession, root: str) -> DataFrame:
    return analytics.horizon_skill(provider_error_summary(spark, root))


def approx_error_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_error_quantiles(_report(spark, root))


def approx_reporting_meters(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_reporting_meters(Tables(spark, root).values("metered_doc"))


def forecast_bias_correction(spark: SparkSession, root: str) -> DataFrame:
    return analytics.forecast_bias_correction(_report(spark, root))


def output_regression(spark: SparkSession, root: str) -> DataFrame:
    return analytics.output_regression(_report(spark, root))


def error_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    docs = t.values("planned_doc")
    plan = availability.availability_by_horizon(docs, t.availability_event, t.series_definition)
    adjusted = scoring.adjust_forecasts(scoring.forecast_window(t.forecast), plan, keep=ADJUSTED_HORIZONS)
    return skill.error_attribution(adjusted, assets.grid_limit(docs), assets.metered_output(t.values("metered_doc"), t.meter))


def persistence_skill(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    report = accuracy_as_known(spark, root, DEFAULT_WINDOW.with_since(None))
    return skill.persistence_skill(report, assets.metered_output(t.values("metered_doc"), t.meter, None))


def forecast_combination(spark: SparkSession, root: str) -> DataFrame:
    return skill.forecast_combination(accuracy_as_known(spark, root))


def forecast_bands(spark: SparkSession, root: str) -> DataFrame:
    return skill.forecast_bands(accuracy_report_full_refresh(spark, root))


def portfolio_netting(spark: SparkSession, root: str) -> DataFrame:
    return skill.portfolio_netting(accuracy_report_full_refresh(spark, root), Tables(spark, root).meter)


# --------------------------------------------------------------- streaming
def stream_metered_output(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = run_folder(spark, "stream_metered_output")
    docs = streams.file_stream(spark, t.stream_path("metered_doc"), streams.schemas.METERED_DOC)
    streams.run_to_completion(streams.start_metered_output(docs, t.meter, f"{base}/out", f"{base}/checkpoint"))
    return streams.read_metered_output(spark, f"{base}/out")


def stream_latest_plan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = run_folder(spark, "stream_latest_plan")
    events = streams.file_stream(spark, t.stream_path("availability_event"), streams.schemas.AVAILABILITY_EVENT)
    streams.run_to_completion(
        streams.start_latest_plan(events, t.series_definition, f"{base}/out", f"{base}/checkpoint"))
    return streams.read_latest_plan(spark, f"{base}/out")


def stream_document_validation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = run_folder(spark, "stream_document_validation")
    out = None
    for source, (schema, has_step) in streams.DOCUMENT_SOURCES.items():
        docs = streams.file_stream(spark, t.stream_path(source), schema)
        clean, quarantine = f"{base}/{source}/clean", f"{base}/{source}/quarantine"
        streams.run_to_completion(streams.start_document_validation(
            docs, source, has_step, clean, quarantine, f"{base}/{source}/checkpoint"))
        verdicts = streams.read_document_verdicts(spark, source, clean, quarantine, schema)
        out = verdicts if out is None else out.unionByName(verdicts)
    return out


def metered_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    readings = stored(analytics.metered_hours(t.values("metered_doc")), "metered-hours")
    return analytics.metered_anomaly_flags(readings, t.values("raw_series_doc"), t.meter_validity,
                                           t.forecast)


def revision_lead_time(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    plan = analytics.meter_plan_as_of(t.availability_event, t.series_definition, "9999-12-31 23:59:59")
    return analytics.revision_lead_time(plan)


def forecast_coverage(spark: SparkSession, root: str) -> DataFrame:
    return analytics.forecast_coverage(Tables(spark, root).forecast)
