"""Data-quality checks on documents, events, validity rows and forecasts.

Each check is a distributed aggregation or join; none brings rows to the
driver.  Checks that look at every document take the three document tables
and tag their rows with ``source``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattscore.config import DEFAULT_WINDOW, FORECAST_P50, FORECAST_P50_ADJUSTED, RunWindow
from wattscore.functions.time import MICROS_PER_HOUR, epoch_micros
from wattscore.operators.scoring import forecast_window

VALID_HOUR_COUNTS = (23, 24, 25)
VALID_SLOT_MINUTES = (15, 30, 60)
FORECAST_KEY = ("group_id", "ts", "provider_id", "forecast_type")


def _tagged(source: str, df: DataFrame, *cols: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), *cols)


# --------------------------------------------------------------------------
# Documents
# --------------------------------------------------------------------------

def document_reason(has_step: bool) -> Column:
    """The first check that a document fails, or null."""
    hours = F.col("hours")
    n_hours = F.size(hours)
    reason = (
        F.when(F.col("meter_id") < 0, "virtual_meter")
        .when(hours.isNull() | (n_hours == 0), "no_hours")
        .when(~n_hours.isin(*VALID_HOUR_COUNTS), "hour_count")
    )
    if has_step:
        step = F.col("slot_minutes")
        expected = F.lit(60) / step
        bad_hour = F.exists(hours, lambda h: h["slots"].isNull() | (F.size(h["slots"]) != expected))
        reason = reason.when(step.isNull() | ~step.isin(*VALID_SLOT_MINUTES), "no_step").when(
            F.coalesce(bad_hour, F.lit(True)), "slot_count")
    any_value = F.exists(
        hours, lambda h: F.coalesce(F.exists(h["slots"], lambda s: s["value"].isNotNull()), F.lit(False)))
    return reason.when(~F.coalesce(any_value, F.lit(False)), "no_values")


def document_verdicts(docs: DataFrame, source: str, has_step: bool) -> DataFrame:
    """Validity and first failing check of each document of one table."""
    reason = document_reason(has_step)
    return docs.select(
        F.lit(source).alias("source"), "doc_id",
        reason.isNull().alias("valid"), reason.alias("reason"))


def validate_day_documents(planned_doc: DataFrame, raw_series_doc: DataFrame,
                           metered_doc: DataFrame) -> DataFrame:
    """One verdict per document of the three document tables: checks run in
    order (virtual meter, hours present, hour count, slot length, slot
    counts, some value present) and the first failing one is the reason."""
    return (
        document_verdicts(planned_doc, "planned_doc", True)
        .unionByName(document_verdicts(raw_series_doc, "raw_series_doc", True))
        .unionByName(document_verdicts(metered_doc, "metered_doc", False))
    )


def route_documents(docs: DataFrame, source: str, has_step: bool, path: str) -> DataFrame:
    """Write the documents of one table below ``path``, apart by ``outcome``:
    ``clean``, or ``quarantine`` with the reason.  Return their verdicts.

    The nested documents are read once; the verdicts come from what was written.
    """
    reason = F.col("reason")
    tagged = docs.withColumn("reason", document_reason(has_step)).withColumn(
        "outcome", F.when(reason.isNull(), "clean").otherwise("quarantine"))
    tagged.write.partitionBy("outcome").parquet(path)
    written = docs.sparkSession.read.schema("doc_id long, reason string, outcome string").parquet(path)
    return written.select(F.lit(source).alias("source"), "doc_id", reason.isNull().alias("valid"), "reason")


def _latest_slot_modified() -> F.Column:
    """Latest non-null slot change time of a document (null without any)."""
    return F.aggregate(
        "hours",
        F.lit(None).cast("timestamp_ntz"),
        lambda acc, h: F.greatest(acc, F.array_max(h["slots"]["modified"])),
    )


def latest_document_per_key(planned_doc: DataFrame, raw_series_doc: DataFrame) -> DataFrame:
    """Per (source, meter, series type, day), the document delivered last:
    greatest latest slot change time (none ranks lowest), ties to the
    highest doc_id; ``documents`` counts all deliveries of the key."""
    def one(source: str, docs: DataFrame) -> DataFrame:
        latest = _latest_slot_modified()
        rank_key = F.struct(latest.isNotNull().alias("known"), latest.alias("latest"), F.col("doc_id"))
        return (
            docs.select("meter_id", "series_type", "day", "doc_id", rank_key.alias("k"))
            .groupBy("meter_id", "series_type", "day")
            .agg(F.max("k").alias("k"), F.count(F.lit(1)).alias("documents"))
            .select(F.lit(source).alias("source"), "meter_id", "series_type", "day",
                    F.col("k.doc_id").alias("doc_id"), "documents")
        )
    return one("planned_doc", planned_doc).unionByName(one("raw_series_doc", raw_series_doc))


def latest_metered_document(metered_doc: DataFrame) -> DataFrame:
    """Per (meter, day), the metered document with the latest change time
    (null ranks lowest), ties to the highest doc_id."""
    key = F.struct(F.col("last_modified").isNotNull().alias("known"), "last_modified", "doc_id")
    return (
        metered_doc.groupBy("meter_id", "day")
        .agg(F.max(key).alias("k"), F.count(F.lit(1)).alias("documents"))
        .select("meter_id", "day", F.col("k.doc_id").alias("doc_id"),
                F.col("k.last_modified").alias("last_modified"), "documents")
    )


def late_metered_documents(metered_doc: DataFrame, max_delay_hours: float = 48) -> DataFrame:
    """Metered documents delivered more than ``max_delay_hours`` after the
    end of the day they describe."""
    day_end = F.timestamp_add("HOUR", F.lit(24), F.col("day"))
    delay = (epoch_micros("last_modified") - epoch_micros(day_end)) / F.lit(float(MICROS_PER_HOUR))
    return (
        metered_doc.where(F.col("last_modified").isNotNull())
        .select("doc_id", "meter_id", "day", "last_modified", delay.alias("delay_hours"))
        .where(F.col("delay_hours") > F.lit(float(max_delay_hours)))
    )


def _all_documents(planned_doc: DataFrame, raw_series_doc: DataFrame, metered_doc: DataFrame) -> DataFrame:
    cols = ("doc_id", "meter_id", "group_id")
    return (
        _tagged("planned_doc", planned_doc, *cols)
        .unionByName(_tagged("raw_series_doc", raw_series_doc, *cols))
        .unionByName(_tagged("metered_doc", metered_doc, *cols))
    )


def orphan_documents(planned_doc: DataFrame, raw_series_doc: DataFrame, metered_doc: DataFrame,
                     meter: DataFrame) -> DataFrame:
    """Documents of real meters unknown to the meter table."""
    docs = _all_documents(planned_doc, raw_series_doc, metered_doc).where(F.col("meter_id") >= 0)
    return docs.join(meter.select("meter_id"), "meter_id", "left_anti").select(
        "source", "doc_id", "meter_id", "group_id")


def group_mismatch_documents(planned_doc: DataFrame, raw_series_doc: DataFrame, metered_doc: DataFrame,
                             meter: DataFrame) -> DataFrame:
    """Documents whose group differs from the meter table's group."""
    docs = _all_documents(planned_doc, raw_series_doc, metered_doc)
    meters = meter.where(F.col("group_id").isNotNull()).select(
        "meter_id", F.col("group_id").alias("meter_group_id"))
    return (
        docs.join(meters, "meter_id", "inner")
        .where(F.col("group_id") != F.col("meter_group_id"))
        .select("source", "doc_id", "meter_id", "group_id", "meter_group_id")
    )


# --------------------------------------------------------------------------
# Meter validity
# --------------------------------------------------------------------------

OVERLAP_BUCKET_DAYS = 7


def overlapping_validity(meter_validity: DataFrame, bucket_days: int = OVERLAP_BUCKET_DAYS) -> DataFrame:
    """One row per unordered pair of validity rows of a meter whose
    ``[valid_from, valid_to)`` ranges overlap, with the overlap bounds.

    Identical rows are first counted, so repeats cost nothing extra: two
    copies of a row give one pair, and two distinct rows with ``a`` and ``b``
    copies give ``a * b`` pairs.  Distinct rows are paired through a
    time-bucketed equi-join: each range is listed in every bucket it spans
    until the last start of its meter, and meets the ranges starting in that
    bucket, so only ranges sharing a bucket are ever compared and an end in
    the far future costs nothing.
    """
    bucket_us = bucket_days * 24 * MICROS_PER_HOUR
    rows = (
        meter_validity.where(F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull()
                             & (F.col("valid_from") < F.col("valid_to")))
        .groupBy("meter_id", "valid_from", "valid_to").agg(F.count(F.lit(1)).alias("copies"))
    )
    first = F.floor(epoch_micros("valid_from") / F.lit(bucket_us)).cast("long")
    last = F.floor((F.least(epoch_micros("valid_to") - F.lit(1), epoch_micros("last_start"))) / F.lit(bucket_us)).cast("long")
    last_starts = rows.groupBy("meter_id").agg(F.max("valid_from").alias("last_start"))
    spans = rows.join(last_starts, "meter_id").select(
        "meter_id", F.col("valid_from").alias("a_from"), F.col("valid_to").alias("a_to"),
        F.col("copies").alias("a_copies"), F.explode(F.sequence(first, F.greatest(first, last))).alias("bucket"))
    starts = rows.select(
        "meter_id", F.col("valid_from").alias("b_from"), F.col("valid_to").alias("b_to"),
        F.col("copies").alias("b_copies"), first.alias("bucket"))
    a_before_b = (F.col("a_from") < F.col("b_from")) | (
        (F.col("a_from") == F.col("b_from")) & (F.col("a_to") < F.col("b_to")))
    pairs = (
        spans.join(starts, ["meter_id", "bucket"], "inner")
        .where(a_before_b & (F.col("b_from") < F.col("a_to")))
        .select("meter_id", F.col("b_from").alias("overlap_from"),
                F.least("a_to", "b_to").alias("overlap_to"),
                (F.col("a_copies") * F.col("b_copies")).alias("pairs"))
    )
    twins = rows.where(F.col("copies") > 1).select(
        "meter_id", F.col("valid_from").alias("overlap_from"), F.col("valid_to").alias("overlap_to"),
        (F.col("copies") * (F.col("copies") - 1) / 2).cast("long").alias("pairs"))
    return (
        pairs.unionByName(twins)
        .select("meter_id", "overlap_from", "overlap_to", F.explode(F.sequence(F.lit(1).cast("long"), "pairs")))
        .drop("col")
    )


def meter_validity_intervals(meter_validity: DataFrame) -> DataFrame:
    """Coalesce each meter's validity rows into maximal disjoint intervals;
    touching intervals merge and a null end is open-ended.  Rows that end
    before or when they start cover nothing and are left out."""
    from pyspark.sql import Window

    rows = meter_validity.where(F.col("valid_from").isNotNull()).where("valid_to IS NULL OR valid_to > valid_from").select(
        "meter_id", "valid_from", "valid_to")
    order = Window.partitionBy("meter_id").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # An open end is larger than any time; null marks it inside the window.
    open_before = F.coalesce(F.max(F.col("valid_to").isNull().cast("int")).over(before) == 1, F.lit(False))
    reach = F.max("valid_to").over(before)
    starts_island = ~open_before & (reach.isNull() | (F.col("valid_from") > reach))
    islands = rows.withColumn("new", starts_island.cast("int")).withColumn(
        "island", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("meter_id", "island").agg(
        F.min("valid_from").alias("valid_from"),
        F.when(F.max(F.col("valid_to").isNull().cast("int")) == 1, F.lit(None)).otherwise(
            F.max("valid_to")).cast("timestamp_ntz").alias("valid_to"),
    ).drop("island")


# --------------------------------------------------------------------------
# Forecasts and metered coverage
# --------------------------------------------------------------------------

def duplicate_forecasts(forecast: DataFrame) -> DataFrame:
    """Forecast keys delivered more than once, and whether copies disagree
    (null equals null and NaN equals NaN)."""
    values = F.struct("baf", "da", "i2", "i3", "i4")
    return (
        forecast.groupBy(*FORECAST_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(values).alias("versions"))
        .where(F.col("copies") >= 2)
        .select(*FORECAST_KEY, "copies", (F.col("versions") > 1).alias("conflicting"))
    )


def missing_metered_hours(forecast: DataFrame, metered: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Forecast group-hours of the window (P50 types) without metered output."""
    hours = (
        forecast_window(forecast, window)
        .where(F.col("forecast_type").isin(FORECAST_P50, FORECAST_P50_ADJUSTED))
        .select("group_id", "ts").distinct()
    )
    return hours.join(metered.select("group_id", "ts"), ["group_id", "ts"], "left_anti")


# --------------------------------------------------------------------------
# Availability events
# --------------------------------------------------------------------------

def event_quality_issues(availability_event: DataFrame, series_definition: DataFrame) -> DataFrame:
    """Event revisions that break the log's rules, with every issue listed in
    a fixed order."""
    known = series_definition.select("series_id").distinct().withColumn("known", F.lit(True))
    ev = availability_event.join(known, "series_id", "left_outer")
    c = F.col
    checks = [
        ("unknown_series", c("known").isNull()),
        ("inverted", c("valid_to") < c("valid_from")),
        ("open_validity", c("valid_to").isNull()),
        ("no_reference", c("ref_from").isNull() | c("ref_to").isNull()),
        ("outside_reference", (c("valid_from") < c("ref_from")) | (c("valid_to") > c("ref_to"))),
        ("null_value", c("value").isNull()),
        ("value_range", (c("value") < 0) | (c("value") > 100)),
        ("no_modified", c("modified").isNull()),
        ("created_after_modified", c("created") > c("modified")),
    ]
    issues = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull())
    return ev.select("event_id", issues.alias("issues")).where(F.size("issues") > 0)


def modified_second(col: str = "modified") -> F.Column:
    us = epoch_micros(col)
    return F.timestamp_add("MICROSECOND", -F.pmod(us, F.lit(1_000_000)), F.col(col))


def revision_ties(availability_event: DataFrame) -> DataFrame:
    """Revisions of one series whose change times share a whole second."""
    return (
        availability_event.where(F.col("modified").isNotNull())
        .groupBy("series_id", modified_second().alias("modified_second"))
        .agg(
            F.count(F.lit(1)).alias("revisions"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("event_id").alias("min_event_id"),
            F.max("event_id").alias("max_event_id"),
        )
        .where(F.col("revisions") >= 2)
    )


def revision_churn(availability_event: DataFrame) -> DataFrame:
    """Plan revisions per series and UTC day of change."""
    both = F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull()
    return (
        availability_event.where(F.col("modified").isNotNull())
        .groupBy("series_id", F.to_date("modified").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("revisions"),
            F.min("modified").alias("first_modified"),
            F.max("modified").alias("last_modified"),
            F.count_distinct(F.when(both, F.struct("valid_from", "valid_to"))).alias("distinct_intervals"),
        )
    )


def heavy_revision_series(availability_event: DataFrame, share: float = 0.01) -> DataFrame:
    """Series holding at least ``share`` of all revisions, with exact counts.

    Counting is a map-side-combined aggregation, so even a series with a
    large share of the log never moves more than one partial count per task.
    """
    counts = availability_event.groupBy("series_id").agg(F.count(F.lit(1)).alias("revisions"))
    total = availability_event.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("revisions") >= F.lit(share) * total)
