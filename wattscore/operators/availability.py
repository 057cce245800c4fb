"""Planned availability as it was known at each planning cutoff.

Availability plans are a bitemporal revision log: every revision carries the
interval it applies to, the reference interval around it and the time it was
made.  For each meter-hour of the availability documents the job needs the
revision that was the latest one visible at six planning cutoffs (day-ahead
and five intraday sessions), evaluated for two local-hour bands.

The as-of views are built in one pass:

* revisions meet whole availability documents through an equi-join on
  ``(meter_id, UTC day)``: each side is exploded into the few days it
  reaches (clipped to the run, with one overflow bucket), and the exact rule
  (lead-in, body, tail) gives the span of document hours a revision covers;
* a document's twelve cutoffs lie at fixed distances from two times, which
  give each revision a bit mask of the views it is visible in, and per (document, hour span, mask) only the latest revision
  is kept before anything is spread over hours; revisions of one reference
  interval share their lead-in and tail spans, so a heavily re-planned plant
  collapses to a few rows per document;
* the spans of a meter meet by UTC day; the twelve winners are the same
  between two ends of spans, so they are resolved once per such stretch and
  only they are spread over hours, where one aggregation per group-hour
  averages them; one number orders the revisions in all picks.

``match_events`` lists every (spine hour, revision, rule) pair and matches
on hour buckets instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattscore.config import (
    BANDS,
    CUTOFFS,
    DEFAULT_WINDOW,
    HORIZON_SESSIONS,
    INTRADAY_CUTOFF_HOURS,
    TYPE_AVAILABILITY_DOC,
    TYPE_AVAILABILITY_EVENT,
    RunWindow,
)
from wattscore.functions.numeric import paired_order
from wattscore.functions.time import (
    MICROS_PER_HOUR,
    epoch_micros,
    epoch_seconds,
    floor_div,
    hour_bucket,
    ts_literal,
)
from wattscore.operators.unpack import docs_in_window, explode_hours

MS_PER_HOUR = 3_600_000
SECONDS_PER_HOUR = 3600
VIEWS = tuple(f"{c}_{b}" for c in CUTOFFS for b in BANDS)
# The intraday views with their cutoff in hours after local midnight, earliest first.
INTRADAY_VIEWS = sorted((k + 24 * (b - 1), f"i{k}_{b}") for k in INTRADAY_CUTOFF_HOURS for b in BANDS)
RULE_LEAD_IN, RULE_TAIL, RULE_BODY = 0, 1, 2
RULE_NAMES = {RULE_LEAD_IN: "lead_in", RULE_TAIL: "tail", RULE_BODY: "body"}


# --------------------------------------------------------------------------
# Cutoff calendar (hourly spine)
# --------------------------------------------------------------------------

def cutoff_columns() -> dict:
    """The twelve cutoff expressions of a spine row, keyed ``{cutoff}_{band}``.

    With ``o`` the UTC offset and ``lat`` the day-ahead time (both ms):
    ``da_1 = day - 24h + lat - o``, ``da_2 = day + lat - o`` and
    ``i{k}_{b} = day + (k + 24 (b - 1)) h - o``.
    """
    day, lat, off = F.col("day"), F.col("lat_ms").cast("long"), F.col("offset_ms").cast("long")
    cols = {
        "da_1": F.timestamp_add("MILLISECOND", lat - off - 24 * MS_PER_HOUR, day),
        "da_2": F.timestamp_add("MILLISECOND", lat - off, day),
    }
    for k in INTRADAY_CUTOFF_HOURS:
        for band in BANDS:
            shift = (k + 24 * (band - 1)) * MS_PER_HOUR
            cols[f"i{k}_{band}"] = F.timestamp_add("MILLISECOND", F.lit(shift) - off, day)
    return cols


def _availability_doc_hours(planned_doc: DataFrame, window: RunWindow, real_meters: bool) -> DataFrame:
    docs = docs_in_window(planned_doc, window, TYPE_AVAILABILITY_DOC, real_meters=real_meters)
    return explode_hours(docs, "group_id", "meter_id", "slot_minutes", "day_ahead_ms", "utc_offset_ms")


def _spine_columns(hours: DataFrame) -> DataFrame:
    """Hour label and planning cutoffs of exploded availability hours.

    The label is the UTC hour of ``ts + slot_minutes`` (so 60-minute documents
    label 23:00 as 0) and is null when the slot length is.
    """
    return (
        hours.withColumnRenamed("hour_ts", "ts")
        .withColumn("hour", F.hour(F.timestamp_add("MINUTE", F.col("slot_minutes"), F.col("ts"))))
        .withColumnRenamed("utc_offset_ms", "offset_ms")
        .withColumnRenamed("day_ahead_ms", "lat_ms")
    )


def cutoff_calendar(planned_doc: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Hourly spine of each real meter's availability documents with its hour
    label and the twelve planning cutoffs."""
    spine = _spine_columns(_availability_doc_hours(planned_doc, window, real_meters=True))
    return spine.select(
        "group_id", "meter_id", "day", "ts", "hour", "offset_ms", "lat_ms",
        *[c.alias(name) for name, c in cutoff_columns().items()],
    )


# --------------------------------------------------------------------------
# Event envelopes and matching
# --------------------------------------------------------------------------

def event_envelopes(availability_event: DataFrame, series_definition: DataFrame) -> DataFrame:
    """Type-11 event revisions with their meter and the validity envelope of
    their reference interval (earliest start, latest end over all revisions
    of the same series and reference interval; null without a reference)."""
    defs = (
        series_definition.where(F.col("series_type") == TYPE_AVAILABILITY_EVENT)
        .select("series_id", "meter_id")
    )
    events = availability_event.select(
        "event_id", "series_id", "value", "valid_from", "valid_to", "ref_from", "ref_to", "modified")
    # The envelope only looks at revisions of the same series, so restricting
    # to type-11 series first gives the same envelopes with less data moved.
    joined = events.join(defs, "series_id", "inner")
    # Aggregated with map-side combining, then joined back: a reference
    # interval with very many revisions never lands whole in one task (the
    # join side holding it can be split by adaptive execution).
    envelope = (
        joined.where(F.col("ref_from").isNotNull() & F.col("ref_to").isNotNull())
        .groupBy("series_id", "ref_from", "ref_to")
        .agg(F.min("valid_from").alias("min_start"), F.max("valid_to").alias("max_end"))
    )
    return joined.join(envelope, ["series_id", "ref_from", "ref_to"], "left_outer").select(
        "event_id", "series_id", "meter_id", "value", "valid_from", "valid_to", "ref_from", "ref_to",
        "min_start", "max_end", "modified",
    )


def _rule_ranges(envelopes: DataFrame, clip_lo, clip_hi, extra: list[str]) -> DataFrame:
    """One row per event, rule and covered hour bucket, clipped to buckets
    ``[clip_lo, clip_hi]``."""
    rules = F.array(
        F.struct(F.lit(RULE_LEAD_IN).alias("rule"), F.col("ref_from").alias("lo"), F.col("min_start").alias("hi")),
        F.struct(F.lit(RULE_TAIL).alias("rule"), F.col("max_end").alias("lo"), F.col("ref_to").alias("hi")),
        F.struct(F.lit(RULE_BODY).alias("rule"), F.col("valid_from").alias("lo"), F.col("valid_to").alias("hi")),
    )
    ranged = (
        envelopes.select("meter_id", *extra, F.explode(rules).alias("r"))
        .select("meter_id", *extra, "r.rule", "r.lo", "r.hi")
        .where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & F.col("meter_id").isNotNull())
        .withColumn("b_lo", F.least(F.greatest(hour_bucket("lo"), clip_lo), clip_hi))
        .withColumn("b_hi", F.least(hour_bucket("hi"), clip_hi))
        .where(F.col("b_lo") <= F.col("b_hi"))
    )
    return ranged.select(
        "meter_id", *extra, "rule", "lo", "hi",
        F.explode(F.sequence("b_lo", "b_hi")).alias("bucket"),
    ).drop("b_lo", "b_hi")


def _rule_holds(ts) -> F.Column:
    lo, hi, rule = F.col("lo"), F.col("hi"), F.col("rule")
    return (
        ((rule == RULE_LEAD_IN) & (lo <= ts) & (ts < hi))
        | ((rule == RULE_TAIL) & (lo < ts) & (ts <= hi))
        | ((rule == RULE_BODY) & (lo <= ts) & (ts <= hi))
    )


# Hours after the window end that a regular day document can reach; spine
# hours further out (only from over-long documents) share one overflow bucket.
SPINE_REACH_HOURS = 48


def _clip_buckets(window: RunWindow):
    """Bucket range the event side is exploded over.

    A spine hour is never before the window start (its document day is in
    the window) and, for documents of up to ``SPINE_REACH_HOURS`` hours, never
    after ``end + SPINE_REACH_HOURS``.  The bucket just past that bound is an
    overflow bucket: spine hours beyond it are mapped to it, and every
    revision reaching past it gets one row in it, so the match stays exact
    for documents of any length while no revision explodes beyond the run.
    """
    lo = hour_bucket(ts_literal(window.start))
    hi = hour_bucket(ts_literal(window.end)) + F.lit(SPINE_REACH_HOURS + 1)
    return lo, hi


def match_events(planned_doc: DataFrame, availability_event: DataFrame, series_definition: DataFrame,
                 window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Pair every spine hour with each event revision covering it, once per
    rule that holds: lead-in ``ref_from <= ts < min_start``, tail
    ``max_end < ts <= ref_to`` or body ``valid_from <= ts <= valid_to``."""
    clip_lo, clip_hi = _clip_buckets(window)
    spine = cutoff_calendar(planned_doc, window).select(
        "group_id", "meter_id", "ts", "hour", "offset_ms", F.least(hour_bucket("ts"), clip_hi).alias("bucket"))
    env = event_envelopes(availability_event, series_definition)
    ranges = _rule_ranges(env, clip_lo, clip_hi, ["event_id", "value", "modified"])
    # Revisions stream through the join and the few spine rows of a key are
    # buffered; a hot meter-hour can be split by adaptive skew handling.
    matched = ranges.join(spine, ["meter_id", "bucket"], "inner").where(_rule_holds(F.col("ts")))
    rule_name = F.create_map(*[F.lit(x) for kv in RULE_NAMES.items() for x in kv])[F.col("rule")]
    return matched.select(
        "group_id", "meter_id", "ts", "hour", "offset_ms", "event_id", "value", "modified",
        rule_name.alias("rule"),
    )


# --------------------------------------------------------------------------
# As-of views
# --------------------------------------------------------------------------

def with_revision_order(revisions: DataFrame) -> DataFrame:
    """Add ``order``, a number that sorts revisions by ``(modified second, event_id)``."""
    return revisions.withColumn("order", paired_order(F.col("mod_sec"), F.col("event_id")))


def _visible_views() -> F.Column:
    """Bit mask of the views that know a revision made in second ``mod_sec``.

    A document's intraday cutoffs lie at fixed hours after its local midnight
    ``midnight_sec``, its day-ahead cutoffs at ``ahead_sec`` and a day before.
    What is known at a cutoff is known at all later ones of its kind.
    """
    bit = {view: 1 << i for i, view in enumerate(VIEWS)}
    age, known = F.col("mod_sec") - F.col("midnight_sec"), None
    later = sum(bit[f"i{k}_{band}"] for k in INTRADAY_CUTOFF_HOURS for band in BANDS)
    for hours, view in INTRADAY_VIEWS:
        known = (F if known is None else known).when(age <= hours * SECONDS_PER_HOUR, F.lit(later))
        later -= bit[view]
    made, ahead = F.col("mod_sec"), F.col("ahead_sec")
    day_ahead = F.when(made <= ahead - 24 * SECONDS_PER_HOUR, F.lit(bit["da_1"] + bit["da_2"])).when(made <= ahead, F.lit(bit["da_2"]))
    return known.otherwise(0) + day_ahead.otherwise(0)


MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _ceil_div(x: F.Column, n: int) -> F.Column:
    return -floor_div(-x, n)


def _availability_docs(planned_doc: DataFrame, window: RunWindow, clip_lo, clip_hi) -> DataFrame:
    """Real-meter availability documents of the window with their hour count
    and cutoffs, one row per UTC day bucket their hours reach (clipped, with
    an overflow bucket as for hour buckets)."""
    docs = docs_in_window(planned_doc, window, TYPE_AVAILABILITY_DOC, real_meters=True).select(
        "doc_id", "group_id", "meter_id", "slot_minutes", "day",
        F.col("day_ahead_ms").alias("lat_ms"), F.col("utc_offset_ms").alias("offset_ms"),
        epoch_micros("day").alias("day_us"), F.size("hours").alias("n"),
    ).where(F.col("n") > 0)
    lat, off = F.col("lat_ms").cast("long"), F.col("offset_ms").cast("long")
    second = lambda shift: floor_div(F.col("day_us") + shift * F.lit(1000), 1_000_000)
    last_us = F.col("day_us") + (F.col("n") - 1).cast("long") * F.lit(MICROS_PER_HOUR)
    return docs.select(
        "doc_id", "group_id", "meter_id", "slot_minutes", "day", "offset_ms", "day_us", "n",
        second(-off).alias("midnight_sec"), second(lat - off).alias("ahead_sec"),
        F.least(floor_div(F.col("day_us"), MICROS_PER_DAY), clip_hi).alias("d_first"),
        F.least(floor_div(last_us, MICROS_PER_DAY), clip_hi).alias("d_last"),
    ).withColumn(
        "last_sec", F.greatest("ahead_sec", F.col("midnight_sec") + INTRADAY_VIEWS[-1][0] * SECONDS_PER_HOUR),
    ).select("*", F.explode(F.sequence("d_first", "d_last")).alias("bucket")).drop("d_last")


def _revision_day_ranges(envelopes: DataFrame, clip_lo, clip_hi) -> DataFrame:
    """One row per revision, rule and UTC day bucket its rule range reaches.

    ``lo_us`` and ``hi_us`` are the first and last microsecond of the range:
    a lead-in ends before ``min_start``, a tail begins after ``max_end``.
    Ranges without any are left out, such as the lead-in of a revision that
    begins with its reference interval.
    """
    span = lambda lo, hi: F.struct(lo.alias("lo_us"), hi.alias("hi_us"))
    rules = F.array(
        span(epoch_micros("ref_from"), epoch_micros("min_start") - 1),
        span(epoch_micros("max_end") + 1, epoch_micros("ref_to")),
        span(epoch_micros("valid_from"), epoch_micros("valid_to")),
    )
    ranged = (
        envelopes.where(F.col("meter_id").isNotNull())
        .select("meter_id", "value", "mod_sec", "order", F.inline(rules))
        .where(F.col("lo_us") <= F.col("hi_us"))
        .withColumn("r_first", F.least(F.greatest(floor_div(F.col("lo_us"), MICROS_PER_DAY), clip_lo), clip_hi))
        .withColumn("r_last", F.least(floor_div(F.col("hi_us"), MICROS_PER_DAY), clip_hi))
        .where(F.col("r_first") <= F.col("r_last"))
    )
    return ranged.select("*", F.explode(F.sequence("r_first", "r_last")).alias("bucket")).drop("r_last")


def _hour_span() -> tuple[F.Column, F.Column]:
    """First and last hour index ``h`` of a document whose hour ``day + h``
    lies in a revision's range, within ``[0, n)``."""
    first = _ceil_div(F.col("lo_us") - F.col("day_us"), MICROS_PER_HOUR)
    last = floor_div(F.col("hi_us") - F.col("day_us"), MICROS_PER_HOUR)
    return F.greatest(first, F.lit(0).cast("long")), F.least(last, (F.col("n") - 1).cast("long"))


def _visible_revisions(planned_doc: DataFrame, availability_event: DataFrame, series_definition: DataFrame,
                       window: RunWindow) -> DataFrame:
    """Per meter, UTC day, hour span and visibility mask, the latest matching revision.

    Revisions meet whole documents, not hours: both sides are exploded into
    the UTC days they reach (a few rows each) and joined on
    ``(meter_id, day)``.  The visibility mask depends only on the document's
    cutoffs, so per (document, hour span, mask) only the latest revision is
    kept.  All revisions of a reference
    interval share their lead-in and tail spans, so a plant re-planned many
    times costs a handful of rows per document instead of one per revision
    and hour.
    """
    clip_lo = floor_div(epoch_micros(ts_literal(window.start)), MICROS_PER_DAY)
    clip_hi = floor_div(
        epoch_micros(ts_literal(window.end)) + F.lit(SPINE_REACH_HOURS * MICROS_PER_HOUR), MICROS_PER_DAY) + 1
    docs = _availability_docs(planned_doc, window, clip_lo, clip_hi)
    env = (
        event_envelopes(availability_event, series_definition)
        .where(F.col("modified").isNotNull())
        .withColumn("mod_sec", epoch_seconds("modified"))
        .transform(with_revision_order)
    )
    ranges = _revision_day_ranges(env, clip_lo, clip_hi)
    # Revisions stream through the join and the few documents of a key are
    # buffered.  The aggregation below is keyed by document, not by the join's
    # columns, so it shuffles what is left and Spark can split a hot meter-day
    # of the join.  A pair meeting on several days counts once, on the first
    # day both reach.
    joined = ranges.join(docs.hint("shuffle_merge"), ["meter_id", "bucket"], "inner").where(
        (F.col("bucket") == F.greatest("d_first", "r_first")) & (F.col("mod_sec") <= F.col("last_sec")))
    h_min, h_max = _hour_span()
    spans = joined.select(
        F.struct("meter_id", "doc_id").alias("doc"), "group_id", "day", "slot_minutes", "offset_ms", "value", "order",
        h_min.alias("h_min"), h_max.alias("h_max"), _visible_views().alias("mask"),
    ).where(F.col("h_min") <= F.col("h_max"))
    latest = spans.groupBy(
        "doc", "group_id", "day", "slot_minutes", "offset_ms", "h_min", "h_max", "mask",
    ).agg(F.max("order").alias("order"), F.max_by("value", "order").alias("value"))
    # Spans are counted in hours after the start of their UTC day, where spans of all documents of a meter meet.
    before = floor_div(F.pmod(epoch_micros("day"), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR)
    placed = latest.select(
        "doc.meter_id", "group_id", "mask", "order", "value", "offset_ms", "slot_minutes", "day", before.alias("before"),
        (F.col("h_min") + before).alias("first"), (F.col("h_max") + before).alias("last"),
    ).select("*", F.explode(F.sequence(floor_div(F.col("first"), 24), floor_div(F.col("last"), 24))).alias("later"))
    midnight = F.col("later") * 24
    return placed.withColumn("start", F.timestamp_add("HOUR", midnight - F.col("before"), F.col("day"))).select(
        "meter_id", "group_id", "mask", "order", "value", F.col("offset_ms").cast("long").alias("offset_ms"), "start",
        F.hour(F.timestamp_add("MINUTE", F.col("slot_minutes"), F.col("start"))).alias("label"),
        F.greatest(F.col("first") - midnight, F.lit(0)).cast("int").alias("first"),
        F.least(F.col("last") - midnight, F.lit(23)).cast("int").alias("last"),
    )


def _meter_views(revisions: DataFrame) -> DataFrame:
    """The revision each meter-hour has in each of the twelve views, from ``_visible_revisions``.

    One row per winning revision, with the views it wins as the bits of
    ``won``.  Going through the revisions of a meter-hour from the latest on,
    each wins the views it is visible in and no later one was.  A meter-hour
    has several spine rows if documents overlap; a revision that wins in
    several of them counts in the one with the highest offset, then the
    highest hour label.
    """
    days = revisions.groupBy("group_id", "meter_id", "start").agg(
        F.collect_list(F.struct("order", "offset_ms", "label", "mask", "value", "first", "last")).alias("seen"))
    # Where a span begins or ends or an hour label starts again at 0, another revision can be first; nowhere else.
    cuts = F.flatten(F.transform("seen", lambda row: F.array(row["first"], row["last"] + 1, 24 - F.coalesce(row["label"], F.lit(0)))))
    stretches = (
        days.withColumn("cuts", F.array_sort(F.array_distinct(cuts)))
        .select("group_id", "start", "seen", "cuts", F.posexplode("cuts").alias("i", "first"))
        .select("group_id", "start", "seen", "first", (F.get("cuts", F.col("i") + 1) - 1).alias("last"))
    )
    covering = F.filter("seen", lambda row: (row["first"] <= F.col("first")) & (F.col("first") <= row["last"]))
    latest_first = F.sort_array(F.transform(covering, lambda row: F.struct(
        row["order"].alias("order"), row["offset_ms"].alias("offset_ms"), ((row["label"] + F.col("first")) % 24).alias("label"),
        row["mask"].alias("mask"), row["value"].alias("value"))), asc=False)
    none = F.struct(F.lit(0).alias("taken"), F.array().cast("array<struct<offset_ms:bigint,label:int,value:double,won:int>>").alias("wins"))

    def take(so_far, row):
        won = row["mask"].bitwiseAND(F.bitwise_not(so_far["taken"]))
        win = F.struct(row["offset_ms"].alias("offset_ms"), row["label"].alias("label"), row["value"].alias("value"), won.alias("won"))
        return F.when(won == 0, so_far).otherwise(F.struct(
            so_far["taken"].bitwiseOR(won).alias("taken"), F.concat(so_far["wins"], F.array(win)).alias("wins")))

    winners = stretches.select("group_id", "start", "first", "last", F.inline(F.aggregate(latest_first, none, take, lambda end: end["wins"])))
    return winners.select("*", F.explode(F.sequence("first", "last")).alias("h")).select(
        "group_id", F.timestamp_add("HOUR", F.col("h"), F.col("start")).alias("ts"), "offset_ms",
        (F.col("label") + F.col("h") - F.col("first")).alias("hour"), "value", "won")


def _group_views(planned_doc: DataFrame, availability_event: DataFrame, series_definition: DataFrame,
                 window: RunWindow) -> DataFrame:
    """One row per (group_id, ts) with, for each of the twelve views, the mean
    winner value and the maximum offset and hour label of the winners, null
    without a winner; plus the actual availability."""
    per_meter = _meter_views(_visible_revisions(planned_doc, availability_event, series_definition, window))
    actual = actual_availability(planned_doc, window).withColumnRenamed("value", "availability_actual")
    rows = per_meter.unionByName(actual, allowMissingColumns=True)
    aggs = [F.max("availability_actual").alias("availability_actual")]
    for i, v in enumerate(VIEWS):
        won = F.col("won").bitwiseAND(F.lit(1 << i)) != 0
        aggs += [
            F.avg(F.when(won, F.col("value"))).alias(f"v_{v}"),
            (F.max(F.when(won, F.col("offset_ms"))) / F.lit(float(MS_PER_HOUR))).alias(f"o_{v}"),
            F.max(F.when(won, F.col("hour"))).alias(f"h_{v}"),
        ]
    return rows.groupBy("group_id", "ts").agg(*aggs)


def _in_band(view: str):
    band = int(view.rsplit("_", 1)[1])
    low, high = BANDS[band]
    local = F.col(f"h_{view}") + F.col(f"o_{view}")
    return (local >= low) & (local <= high)


def availability_as_of(planned_doc: DataFrame, availability_event: DataFrame, series_definition: DataFrame,
                       cutoff: str, band: int, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Group availability per hour as known at one cutoff (``da``, ``i6``,
    ``i8``, ``i12``, ``i16`` or ``i18``), kept for the hours whose local hour
    falls in ``band`` (1: 0..23, 2: 24..48)."""
    view = f"{cutoff}_{band}"
    if view not in VIEWS:
        raise ValueError(f"unknown cutoff/band {cutoff!r}/{band!r}")
    views = _group_views(planned_doc, availability_event, series_definition, window)
    return views.where(_in_band(view)).select(
        "group_id", "ts",
        F.col(f"v_{view}").alias("value"),
        F.col(f"o_{view}").alias("offset_h"),
        F.col(f"h_{view}").alias("hour"),
    )


def _view_values(cutoff: str) -> F.Column:
    """Values of one cutoff across both bands, as a possibly empty array."""
    return F.filter(
        F.array(*[F.when(_in_band(f"{cutoff}_{b}"), F.struct(F.col(f"v_{cutoff}_{b}").alias("v"))) for b in BANDS]),
        lambda x: x.isNotNull(),
    )


def blend_horizons(views: DataFrame) -> DataFrame:
    """Day-ahead anchored blend of the as-of views into DA, I2, I3 and I4.

    Anchors are the day-ahead view rows of both bands; each intraday view is
    matched to them on the group-hour (several matches give several rows,
    none gives null).  The intraday value replaces the day-ahead one inside
    its session's local-hour range.
    """
    anchors = F.filter(
        F.array(*[
            F.when(_in_band(f"da_{b}"), F.struct(
                F.col(f"v_da_{b}").alias("v"),
                (F.col(f"h_da_{b}") + F.col(f"o_da_{b}")).alias("local"),
            ))
            for b in BANDS
        ]),
        lambda x: x.isNotNull(),
    )
    intraday = [f"i{k}" for k in INTRADAY_CUTOFF_HOURS]
    rows = views.select(
        "group_id", "ts",
        F.explode(anchors).alias("anchor"),
        *[_view_values(c).alias(f"vals_{c}") for c in intraday],
        "availability_actual",
    )
    for c in intraday:
        rows = rows.withColumn(f"x_{c}", F.explode_outer(f"vals_{c}")).drop(f"vals_{c}")
    local, da = F.col("anchor.local"), F.col("anchor.v")
    out = {"availability_da": da}
    for horizon, sessions in HORIZON_SESSIONS.items():
        expr = None
        for cutoff, lo, hi in sessions:
            cond = (local >= lo) & (local < hi)
            expr = F.when(cond, F.col(f"x_{cutoff}.v")) if expr is None else expr.when(cond, F.col(f"x_{cutoff}.v"))
        out[f"availability_{horizon}"] = expr.otherwise(da)
    return rows.select(
        "group_id", "ts",
        *[c.alias(n) for n, c in out.items()],
        "availability_actual",
    )


def availability_by_horizon(planned_doc: DataFrame, availability_event: DataFrame,
                            series_definition: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Day-ahead and two-, three- and four-session intraday availability per
    group and hour, with the stored actual availability alongside."""
    return blend_horizons(_group_views(planned_doc, availability_event, series_definition, window))


def actual_availability(planned_doc: DataFrame, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Hourly group availability as stored: the mean of all non-null slot
    values of all meters and documents of the group-hour."""
    docs = docs_in_window(planned_doc, window, TYPE_AVAILABILITY_DOC)
    hours = explode_hours(docs, "group_id")
    slots = hours.select("group_id", "hour_ts", F.explode("slots.value").alias("value"))
    return (
        slots.where(F.col("value").isNotNull())
        .groupBy("group_id", F.col("hour_ts").alias("ts"))
        .agg(F.avg("value").alias("value"))
    )
