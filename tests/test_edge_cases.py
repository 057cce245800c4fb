"""Boundary, null and tie rules of the operators, on small made-up rows."""

from datetime import timedelta


from tests.factories import (
    T0, definitions, events, forecasts, hours_of, metered, planned, raw, ts, validity, worked_example,
)
from wattscore.config import RunWindow
from wattscore.operators import assets, availability, quality, scoring, unpack
from wattscore.plans.report import accuracy_report, report_stages

DAY_WINDOW = RunWindow("2024-01-10 00:00:00", "2024-01-10 23:00:00", "2024-01-01 00:00:00")


def test_metered_slots_step_one_hour(spark):
    # Slot k of hour h lands at day + (h + k) hours.
    docs = metered(spark, [(1, 1, 5, T0, T0, hours_of(lambda h: [1.0, 2.0, 3.0, 4.0] if h == 0 else [], 2))])
    got = sorted((r["ts"], r["value"]) for r in unpack.unpack_metered_readings(docs, None).collect())
    assert got == [(T0 + timedelta(hours=k), float(k + 1)) for k in range(4)]


def test_metered_since_excludes_null_change_time(spark):
    docs = metered(spark, [(1, 1, 5, T0, None, hours_of(lambda h: [1.0], 1)),
                           (2, 1, -5, T0, T0, hours_of(lambda h: [1.0], 1))])
    assert unpack.unpack_metered_readings(docs, "2020-01-01").count() == 0
    # A full refresh reads the document without a change time, never a virtual meter.
    assert unpack.unpack_metered_readings(docs, None).count() == 1


def test_hour_label_and_null_step(spark):
    # 60-minute documents label 23:00 as hour 0; a null step gives a null label.
    docs = planned(spark, [(1, 1, 5, 9, T0, 60, 0, 0, hours_of(lambda h: [100.0])),
                           (2, 1, 6, 9, T0, None, 0, 0, hours_of(lambda h: [100.0]))])
    rows = {(r["meter_id"], r["ts"]): r["hour"] for r in availability.cutoff_calendar(docs, DAY_WINDOW).collect()}
    assert rows[(5, ts("2024-01-10 23:00:00"))] == 0
    assert rows[(5, ts("2024-01-10 05:00:00"))] == 6
    assert rows[(6, ts("2024-01-10 05:00:00"))] is None


def test_cutoffs(spark):
    docs = planned(spark, [(1, 1, 5, 9, T0, 15, 36_000_000, 3_600_000, hours_of(lambda h: [100.0], 1))])
    r = availability.cutoff_calendar(docs, DAY_WINDOW).first()
    assert r["da_1"] == ts("2024-01-09 09:00:00")
    assert r["da_2"] == ts("2024-01-10 09:00:00")
    assert r["i6_1"] == ts("2024-01-10 05:00:00")
    assert r["i18_2"] == ts("2024-01-11 17:00:00")


def _one_meter(spark, event_rows, offset=0, lat=0):
    docs = planned(spark, [(1, 1, 5, 9, T0, 60, lat, offset, hours_of(lambda h: [100.0]))])
    return docs, events(spark, event_rows), definitions(spark, [(50, 5, 11)])


def test_tie_between_documents_of_one_hour(spark):
    """The same revision wins in both documents; the higher offset counts, then the higher hour label."""
    at = ts("2024-01-10 05:00:00")
    revision = [(1, 50, 40.0, T0, ts("2024-01-10 23:00:00"), None, None, None, ts("2024-01-01 00:00:00"))]
    row = lambda doc, step, offset: (doc, 1, 5, 9, T0, step, 0, offset, hours_of(lambda h: [100.0]))
    for first, second, wanted in (
            ((60, 0), (60, 3_600_000), (1.0, 6)), ((15, 3_600_000), (60, 0), (1.0, 5)), ((15, 0), (60, 0), (0.0, 6)), ((None, 0), (15, 0), (0.0, 5))):
        for order in ((first, second), (second, first)):
            docs = planned(spark, [row(k, *spine) for k, spine in enumerate(order)])
            found = availability.availability_as_of(docs, events(spark, revision), definitions(spark, [(50, 5, 11)]), "da", 1, DAY_WINDOW)
            assert [(r.value, r.offset_h, r.hour) for r in found.where(found.ts == at).collect()] == [(40.0, *wanted)]


def test_interval_rule_boundaries(spark):
    # Lead-in is closed-open, tail open-closed, body closed on both ends; gaps match nothing.
    ref_from, ref_to = ts("2024-01-10 02:00:00"), ts("2024-01-10 20:00:00")
    rows = [
        (1, 50, 10.0, ts("2024-01-10 05:00:00"), ts("2024-01-10 07:00:00"), ref_from, ref_to, None, T0),
        (2, 50, 20.0, ts("2024-01-10 10:00:00"), ts("2024-01-10 12:00:00"), ref_from, ref_to, None, T0),
    ]
    docs, ev, defs = _one_meter(spark, rows)
    got = {}
    for r in availability.match_events(docs, ev, defs, DAY_WINDOW).collect():
        got.setdefault(r["ts"].hour, set()).add((r["event_id"], r["rule"]))
    assert got[2] == {(1, "lead_in"), (2, "lead_in")}  # ref_from is inside the lead-in
    assert got[4] == {(1, "lead_in"), (2, "lead_in")}
    assert got[5] == {(1, "body")}  # min_start is not lead-in any more
    assert got[7] == {(1, "body")}
    assert 8 not in got and 9 not in got  # gap between revisions
    assert got[12] == {(2, "body")}  # max_end belongs to the body, not the tail
    assert got[13] == {(1, "tail"), (2, "tail")}
    assert got[20] == {(1, "tail"), (2, "tail")}  # ref_to is inside the tail
    assert 1 not in got and 21 not in got


def test_envelope_ignores_null_reference(spark):
    # An event without a reference interval gets no envelope but still has its body.
    rows = [(1, 50, 10.0, ts("2024-01-10 05:00:00"), ts("2024-01-10 06:00:00"), None, ts("2024-01-10 20:00:00"),
             None, T0)]
    docs, ev, defs = _one_meter(spark, rows)
    env = availability.event_envelopes(ev, defs).first()
    assert env["min_start"] is None and env["max_end"] is None
    got = {(r["ts"].hour, r["rule"]) for r in availability.match_events(docs, ev, defs, DAY_WINDOW).collect()}
    assert got == {(5, "body"), (6, "body")}


def test_as_of_seconds_ties_and_null_value(spark):
    # Revisions are compared in whole seconds and ties go to the highest
    # event id; a winning null value does not fall back to an older one.
    vf, vt = ts("2024-01-09 00:00:00"), ts("2024-01-11 00:00:00")
    cut = ts("2024-01-09 00:00:00")  # da_1 with lat = offset = 0
    rows = [
        (1, 50, 30.0, vf, vt, vf, vt, None, cut + timedelta(microseconds=900_000)),  # same second as the cutoff
        (3, 50, 40.0, vf, vt, vf, vt, None, cut + timedelta(microseconds=100)),
        (2, 50, 50.0, vf, vt, vf, vt, None, cut - timedelta(seconds=10)),
    ]
    docs, ev, defs = _one_meter(spark, rows)
    view = {r["ts"].hour: r["value"] for r in
            availability.availability_as_of(docs, ev, defs, "da", 1, DAY_WINDOW).collect()}
    assert view[3] == 40.0  # event 3 ties event 1 on the second and has the higher id
    null_rows = rows + [(4, 50, None, vf, vt, vf, vt, None, cut)]
    docs, ev, defs = _one_meter(spark, null_rows)
    view = {r["ts"].hour: r["value"] for r in
            availability.availability_as_of(docs, ev, defs, "da", 1, DAY_WINDOW).collect()}
    assert view[3] is None


def test_bands_and_anchor(spark):
    # Local hours outside both bands have no anchor, so no availability row.
    rows = [(1, 50, 30.0, ts("2024-01-09 00:00:00"), ts("2024-01-12 00:00:00"), None, None, None,
             ts("2024-01-01 00:00:00"))]
    docs, ev, defs = _one_meter(spark, rows, offset=-3 * 3_600_000)
    got = {r["ts"].hour for r in availability.availability_by_horizon(docs, ev, defs, DAY_WINDOW).collect()}
    # hour label = (h + 1) % 24, local = label - 3: labels 0..2 give negative local hours.
    assert got == set(range(2, 23))


def test_grid_limit_all_null_hour_is_zero(spark):
    # Null slots are skipped and an all-null hour sums to 0, capping at 0.
    docs = planned(spark, [(1, 1, 5, 10, T0, 60, 0, 0, hours_of(lambda h: [None, None] if h == 3 else [2.0, 3.0]))])
    got = {r["ts"].hour: r["grid_limit"] for r in assets.grid_limit(docs, DAY_WINDOW).collect()}
    assert got[3] == 0.0 and got[4] == 5.0


def test_cap_keeps_null_and_caps_nan(spark):
    # A null forecast stays null; NaN counts as larger than any limit.
    adjusted = spark.createDataFrame(
        [(1, T0, 1, 3, 1.0, None, float("nan"), 70.0, 30.0, 100.0, 100.0, 100.0, 100.0, 100.0)],
        "group_id bigint, ts timestamp_ntz, provider_id int, forecast_type int, forecast_baf double, "
        "forecast_da double, forecast_i2 double, forecast_i3 double, forecast_i4 double, availability_actual double, "
        "availability_da double, availability_i2 double, availability_i3 double, availability_i4 double")
    limits = spark.createDataFrame([(1, T0, 50.0)], "group_id bigint, ts timestamp_ntz, grid_limit double")
    r = scoring.cap_forecasts(adjusted, limits).first()
    assert r["forecast_da"] is None
    assert r["forecast_i2"] == 50.0 and r["forecast_i3"] == 50.0 and r["forecast_i4"] == 30.0
    none = scoring.cap_forecasts(adjusted, limits.limit(0)).first()
    assert none["grid_limit"] is None and none["forecast_i3"] == 70.0
    assert none["forecast_i2"] == 1.7976931348623157e308


def test_capacity_counts_overlaps_twice_and_skips_open_end(spark):
    # Overlapping validity counts twice; an open end never matches.
    docs = raw(spark, [(1, 1, 5, 16, T0, 60, hours_of(lambda h: [10.0])),
                       (2, 1, 6, 16, T0, 60, hours_of(lambda h: [7.0]))])
    v = validity(spark, [(5, ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00")),
                         (5, ts("2024-01-05 00:00:00"), ts("2024-02-01 00:00:00")),
                         (6, ts("2024-01-01 00:00:00"), None)])
    got = {r["ts"].hour: r["capacity"] for r in assets.group_capacity(docs, v, DAY_WINDOW).collect()}
    assert got[0] == 20.0 and len(got) == 24


def test_capacity_of_documents_off_the_utc_day(spark):
    """Documents that begin late in the day, between full hours, last longer than a day or meet a change of validity."""
    start, half, change = ts("2024-01-10 22:00:00"), ts("2024-01-10 05:30:00"), ts("2024-01-11 01:00:00")
    docs = raw(spark, [(1, 1, 5, 16, start, 60, hours_of(lambda h: [float(h), 2.0], 30)),
                       (2, 1, 5, 16, T0, 60, hours_of(lambda h: [100.0] if h == 23 else None)),
                       (3, 1, 6, 16, half, 60, hours_of(lambda h: [None], 2)),
                       (4, 1, 7, 16, T0, None, hours_of(lambda h: [1.0]))])
    always = (ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00"))
    v = validity(spark, [(5, always[0], ts("2024-01-12 02:00:00")), (5, change, always[1]), (6, *always), (7, *always)])
    got = {r["ts"]: r["capacity"] for r in assets.group_capacity(docs, v, DAY_WINDOW).collect()}
    wanted = {start + timedelta(hours=h): max(h, 2.0) * (1 if h < 3 or h >= 28 else 2) for h in range(30)}
    assert got == wanted | {start + timedelta(hours=1): 100.0, half: None, half + timedelta(hours=1): None}


def test_zero_capacity_gives_null_ratio(spark):
    # Q12
    capped = spark.createDataFrame([(1, T0, 1, 3, 5.0, 5.0, 5.0, 5.0, 5.0, 100.0, 100.0, 100.0, 100.0, 100.0, None)],
                                   scoring_schema())
    metered_df = spark.createDataFrame([(1, T0, 4.0)], "group_id bigint, ts timestamp_ntz, metered double")
    cap = spark.createDataFrame([(1, T0, 0.0)], "group_id bigint, ts timestamp_ntz, capacity double")
    r = scoring.forecast_errors(capped, metered_df, cap).first()
    assert r["error_da"] == 1.0 and r["cap_error_da"] is None


def scoring_schema():
    return ("group_id bigint, ts timestamp_ntz, provider_id int, forecast_type int, forecast_baf double, "
            "forecast_da double, forecast_i2 double, forecast_i3 double, forecast_i4 double, "
            "availability_actual double, availability_da double, availability_i2 double, availability_i3 double, "
            "availability_i4 double, grid_limit double")


def test_duplicate_forecasts_collapse_in_report(spark):
    # Identical forecast rows give one report row; conflicting ones stay.
    inp = worked_example(spark)
    at = ts("2024-01-10 17:00:00")
    dup = forecasts(spark, [(1, at, 17, 1, 3, 55.0, 100.0, 90.0, 80.0, 70.0)] * 2
                    + [(1, at, 17, 1, 3, 56.0, 100.0, 90.0, 80.0, 70.0)])
    inp.forecast = dup
    assert accuracy_report(inp, DAY_WINDOW).count() == 2
    assert report_stages(inp, DAY_WINDOW).errors.count() == 3


def test_virtual_meters_count_only_in_actual(spark):
    # Actual availability reads every meter id, the spine only real ones.
    docs = planned(spark, [(1, 1, -7, 9, T0, 60, 0, 0, hours_of(lambda h: [40.0])),
                           (2, 1, 5, 9, T0, 60, 0, 0, hours_of(lambda h: [80.0]))])
    got = {r["ts"].hour: r["value"] for r in availability.actual_availability(docs, DAY_WINDOW).collect()}
    assert got[0] == 60.0
    assert {r["meter_id"] for r in availability.cutoff_calendar(docs, DAY_WINDOW).collect()} == {5}


def test_window_is_closed_on_document_day(spark):
    # A window starting mid-day drops that whole document day.
    docs = planned(spark, [(1, 1, 5, 9, T0, 60, 0, 0, hours_of(lambda h: [80.0]))])
    late = RunWindow("2024-01-10 06:00:00", "2024-01-11 00:00:00", None)
    assert availability.actual_availability(docs, late).count() == 0
    assert availability.actual_availability(docs, DAY_WINDOW).count() == 24


def test_empty_and_null_arrays(spark):
    docs = planned(spark, [(1, 1, 5, 9, T0, 15, 0, 0, None), (2, 1, 5, 9, T0, 15, 0, 0, []),
                           (3, 1, 5, 9, T0, 15, 0, 0, hours_of(lambda h: None, 2)),
                           (4, 1, 5, 9, T0, 15, 0, 0, hours_of(lambda h: [float("nan"), None, ...], 1))])
    slots = unpack.unpack_availability_slots(docs, DAY_WINDOW).collect()
    assert len(slots) == 1 and slots[0]["value"] != slots[0]["value"]  # NaN kept, nulls dropped
    verdicts = {r["doc_id"]: r["reason"] for r in
                quality.validate_day_documents(docs, raw(spark, []), metered(spark, [])).collect()}
    assert verdicts == {1: "no_hours", 2: "no_hours", 3: "hour_count", 4: "hour_count"}


def test_meter_validity_intervals(spark):
    v = validity(spark, [
        (1, ts("2024-01-01 00:00:00"), ts("2024-01-05 00:00:00")),
        (1, ts("2024-01-05 00:00:00"), ts("2024-01-07 00:00:00")),  # touches: merges
        (1, ts("2024-01-03 00:00:00"), ts("2024-01-04 00:00:00")),  # inside
        (1, ts("2024-01-09 00:00:00"), None),                        # open end
        (1, ts("2024-01-10 00:00:00"), ts("2024-01-11 00:00:00")),  # inside the open one
        (2, None, ts("2024-01-05 00:00:00")),                        # no start: ignored
        (3, ts("2024-01-05 00:00:00"), ts("2024-01-04 00:00:00")),  # inverted: ignored
        (3, ts("2024-01-05 00:00:00"), ts("2024-01-05 00:00:00")),  # empty: ignored
    ])
    got = sorted((r["meter_id"], r["valid_from"], r["valid_to"]) for r in quality.meter_validity_intervals(v).collect())
    assert got == [(1, ts("2024-01-01 00:00:00"), ts("2024-01-07 00:00:00")), (1, ts("2024-01-09 00:00:00"), None)]


def test_overlapping_validity_counts_pairs(spark):
    row = (1, ts("2024-01-01 00:00:00"), ts("2024-01-05 00:00:00"))
    other = (1, ts("2024-01-04 00:00:00"), ts("2024-03-05 00:00:00"))  # spans many buckets
    v = validity(spark, [row, row, other, (1, ts("2024-03-05 00:00:00"), ts("2024-03-06 00:00:00"))])
    got = sorted((r["overlap_from"], r["overlap_to"]) for r in quality.overlapping_validity(v).collect())
    assert got == sorted([(row[1], row[2])] + [(other[1], row[2])] * 2)


def test_event_quality_issue_order(spark):
    ev = events(spark, [(1, 99, 120.0, ts("2024-01-02 00:00:00"), ts("2024-01-01 00:00:00"), None, None,
                         ts("2024-01-03 00:00:00"), ts("2024-01-02 00:00:00"))])
    r = quality.event_quality_issues(ev, definitions(spark, [(50, 5, 11)])).first()
    assert r["issues"] == ["unknown_series", "inverted", "no_reference", "value_range", "created_after_modified"]


def test_overlong_document_meets_late_revisions(spark):
    # A malformed 80-hour document reaches beyond the usual clip; revisions
    # lying entirely past it must still match its late hours.
    docs = planned(spark, [(1, 1, 5, 9, T0, 60, 0, 0, hours_of(lambda h: [100.0], 80))])
    late = ts("2024-01-13 05:00:00")  # hour 77 of the document
    ev = events(spark, [(1, 50, 30.0, late, late, None, None, None, T0)])
    window = RunWindow("2024-01-10 00:00:00", "2024-01-10 00:00:00", None)
    got = [(r["ts"], r["rule"]) for r in availability.match_events(docs, ev, definitions(spark, [(50, 5, 11)]),
                                                                    window).collect()]
    assert got == [(late, "body")]


def test_a_revision_is_known_from_the_second_of_a_cutoff_on(spark):
    """Offset 1:30 h, day-ahead time 10 h; a plan made in the second of a cutoff is in that view, one made a second later is not."""
    whole_day = (T0, ts("2024-01-10 23:00:00"), None, None, None)
    docs, _, defs = _one_meter(spark, [], offset=5_400_000, lat=36_000_000)
    cutoffs = availability.cutoff_calendar(docs, DAY_WINDOW).first()
    late = [(i, 50, 40.0, *whole_day, cutoffs[view] + timedelta(seconds=i % 2)) for i, view in enumerate(
        view for view in availability.VIEWS for _ in range(2))]
    revisions = availability._visible_revisions(docs, events(spark, late), defs, DAY_WINDOW)
    known = {r["order"] % 2**64: r["mask"] for r in revisions.collect()}
    for i, (*_, made) in enumerate(late):
        wanted = sum(1 << k for k, view in enumerate(availability.VIEWS) if made <= cutoffs[view])
        # Of several revisions with one mask only the latest is kept.
        assert known.get(i, wanted) == wanted
    assert set(known.values()) == {sum(1 << k for k, view in enumerate(availability.VIEWS) if made <= cutoffs[view]) for *_, made in late} - {0}
