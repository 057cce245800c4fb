"""Continuous jobs: metered roll-up, current plan and document validation.

Each job reads its input folder as a file stream, keeps its state in the
checkpoint folder it is given (on the cluster's shared storage) and writes
through the epoch sink, so a restart resumes from the checkpoint without
losing or repeating rows.  ``run_to_completion`` drains what is available
(``availableNow``) and stops; production runs use a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattscore.config import DEFAULT_WINDOW, RunWindow
from wattscore.operators.analytics import latest_plan
from wattscore.operators.assets import active_meter_ids
from wattscore.operators.quality import document_reason
from wattscore.operators.unpack import unpack_metered_readings
from wattscore.sources import schemas
from wattscore.streaming.epochs import epoch_writer, latest_per_key, read_epochs

METERED_OUTPUT_SCHEMA = "group_id bigint, ts timestamp_ntz, metered double"
PLAN_SCHEMA = "meter_id bigint, ts timestamp_ntz, value double, event_id bigint, modified timestamp_ntz"


def file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """New files of a folder; all that have landed form one micro-batch unless their number is limited."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_to_completion(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_metered_output(docs: DataFrame, meter: DataFrame, sink: str, checkpoint: str,
                         since=DEFAULT_WINDOW.since):
    """Hourly group metered output over a stream of metered documents.

    No watermark: a late or re-delivered document updates its hours however
    old they are; the state holds one running sum per group-hour.
    """
    readings = unpack_metered_readings(docs, since).join(active_meter_ids(meter), "meter_id", "left_semi")
    totals = readings.groupBy("group_id", "ts").agg(F.sum("value").alias("metered"))
    return (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(epoch_writer(sink)))


def read_metered_output(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(read_epochs(spark, sink, METERED_OUTPUT_SCHEMA), ["group_id", "ts"])


def start_latest_plan(events: DataFrame, series_definition: DataFrame, sink: str, checkpoint: str,
                      window: RunWindow = DEFAULT_WINDOW):
    """Each meter's current planned availability per hour over a stream of
    event revisions: the latest revision covering the hour wins, so a late
    arrival never overrides a newer revision."""
    plan = latest_plan(events, series_definition, window)
    return (plan.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(epoch_writer(sink)))


def read_latest_plan(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(read_epochs(spark, sink, PLAN_SCHEMA), ["meter_id", "ts"])


def start_document_validation(docs: DataFrame, source: str, has_step: bool, clean: str, quarantine: str,
                              checkpoint: str):
    """Route a stream of day documents: valid ones to ``clean``, failing ones
    with their reason to ``quarantine`` (one folder per epoch each).

    Each outcome reads the new files by itself: unpacked documents take many
    times the room of their files, too much to keep a batch of them.
    """
    def route(batch: DataFrame, epoch_id: int) -> None:
        checked = batch.withColumn("reason", document_reason(has_step))
        checked.where("reason IS NULL").drop("reason").write.mode("overwrite").parquet(
            f"{clean}/epoch={epoch_id}")
        checked.where("reason IS NOT NULL").write.mode("overwrite").parquet(
            f"{quarantine}/epoch={epoch_id}")

    return docs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)


def read_document_verdicts(spark: SparkSession, source: str, clean: str, quarantine: str, doc_schema) -> DataFrame:
    good = read_epochs(spark, clean, doc_schema).select(
        F.lit(source).alias("source"), "doc_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    bad_schema = T.StructType(doc_schema.fields + [T.StructField("reason", T.StringType())])
    bad = read_epochs(spark, quarantine, bad_schema).select(
        F.lit(source).alias("source"), "doc_id", F.lit(False).alias("valid"), "reason")
    return good.unionByName(bad)


DOCUMENT_SOURCES = {
    "planned_doc": (schemas.PLANNED_DOC, True),
    "raw_series_doc": (schemas.RAW_SERIES_DOC, True),
    "metered_doc": (schemas.METERED_DOC, False),
}


def start_report_refresh(stream: DataFrame, kind: str, inputs, table, window: RunWindow = DEFAULT_WINDOW):
    """Keep the published report current as one input streams in.

    ``kind`` names the streamed input (``metered_doc``, ``forecast`` or
    ``availability_event``).  Every micro-batch finds the groups and days it
    can change inside the run window, recomputes the report for these from
    all inputs as they are then (``inputs`` is a function that reads them, so
    files that landed since the start count too) and replaces them in one atomic commit.
    Replaying a batch restates the same days with the same rows, so restarts
    are safe; one query per input, each with its own checkpoint.
    """
    from wattscore.plans import changed_days

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        now = inputs()
        if kind == "metered_doc":
            days = changed_days.days_of_documents(batch, now.meter)
        elif kind == "forecast":
            days = changed_days.days_of_forecasts(batch)
        else:
            days = changed_days.days_of_revisions(batch, now.series_definition, now.planned_doc, window)
        changed_days.restate_days(table, now, days, window)

    if kind not in ("metered_doc", "forecast", "availability_event"):
        raise ValueError(f"no refresh rule for {kind!r}")
    return (stream.writeStream.option("checkpointLocation", f"{table.root}/_stream_checkpoint/{kind}")
            .foreachBatch(refresh))
