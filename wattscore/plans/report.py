"""The accuracy report: the whole scoring dataflow as one Spark plan.

``accuracy_report`` composes the operators into one plan whose joins all run
on the ``(group_id, ts)`` key; every hourly input is aggregated on that key,
so the joins reuse those partitionings instead of shuffling again, and the
final de-duplication is clustered by the same key.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattscore.config import DEFAULT_WINDOW, RunWindow
from wattscore.operators.assets import group_capacity, grid_limit, metered_output
from wattscore.operators.availability import availability_by_horizon
from wattscore.operators.scoring import (
    adjust_forecasts,
    cap_forecasts,
    forecast_errors,
    forecast_window,
)
from wattscore.sources.schemas import REPORT_COLUMNS
from wattscore.sources.tables import DOCUMENT_TABLES, Tables

STAGES = ("forecast", "availability", "adjusted", "capped", "report")


@dataclass
class ReportInputs:
    """The eight input tables of the report."""

    forecast: DataFrame
    availability_event: DataFrame
    series_definition: DataFrame
    meter: DataFrame
    meter_validity: DataFrame
    planned_doc: DataFrame
    raw_series_doc: DataFrame
    metered_doc: DataFrame

    @classmethod
    def from_tables(cls, tables: Tables) -> "ReportInputs":
        """Inputs of a folder; documents are read with slot values only, the
        one slot field the report uses."""
        return cls(**{
            name: tables.values(name) if name in DOCUMENT_TABLES else getattr(tables, name)
            for name in cls.__dataclass_fields__
        })

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "ReportInputs":
        return cls.from_tables(Tables(spark, root))


@dataclass
class ReportStages:
    forecast: DataFrame
    availability: DataFrame
    adjusted: DataFrame
    capped: DataFrame
    errors: DataFrame
    report: DataFrame


def report_stages(inputs: ReportInputs, window: RunWindow = DEFAULT_WINDOW,
                  observe: dict | None = None) -> ReportStages:
    """Build every stage of the report.  When ``observe`` is a dict, each
    stage gets a row-count ``Observation`` stored in it under the stage name;
    the counts are filled by the single action that evaluates the report."""

    def watch(name: str, df: DataFrame) -> DataFrame:
        if observe is None:
            return df
        obs = Observation(f"{name}_rows")
        observe[name] = obs
        return df.observe(obs, F.count(F.lit(1)).alias("rows"))

    forecasts = watch("forecast", forecast_window(inputs.forecast, window))
    availability = watch("availability", availability_by_horizon(
        inputs.planned_doc, inputs.availability_event, inputs.series_definition, window.documents))
    adjusted = watch("adjusted", adjust_forecasts(forecasts, availability))
    capped = watch("capped", cap_forecasts(adjusted, grid_limit(inputs.planned_doc, window.documents)))
    errors = forecast_errors(
        capped,
        metered_output(inputs.metered_doc, inputs.meter, window.since),
        group_capacity(inputs.raw_series_doc, inputs.meter_validity, window.documents),
    )
    report = watch("report", errors.distinct().select(*REPORT_COLUMNS))
    return ReportStages(forecasts, availability, adjusted, capped, errors, report)


def observed_counts(stages: ReportStages, observed: dict) -> dict[str, int]:
    """The row count of every stage after the report was evaluated.

    Spark leaves branches out when the other side of a join is empty; a stage
    that was left out is counted by itself.
    """
    def count(name: str) -> int:
        try:
            return int(observed[name].get["rows"])
        except Py4JJavaError:  # no figures
            return getattr(stages, name).count()

    return {name: count(name) for name in STAGES}


def accuracy_report(inputs: ReportInputs, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Score every group, hour, provider and P50 forecast type of the window
    against metered output; identical rows appear once."""
    return report_stages(inputs, window).report


def stage_counts(spark: SparkSession, inputs: ReportInputs, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Row counts of the report's stages, gathered during one evaluation of
    the report (``Observation`` metrics; nothing is counted twice)."""
    observed: dict = {}
    stages = report_stages(inputs, window, observe=observed)
    stages.report.write.format("noop").mode("overwrite").save()
    rows = list(observed_counts(stages, observed).items())
    return spark.createDataFrame(rows, "stage string, row_count bigint")


def report_preview(report: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` report rows ordered by key, then by every other column
    ascending with nulls first."""
    return report.orderBy(*[F.col(c).asc_nulls_first() for c in REPORT_COLUMNS]).limit(n)
