"""Forecasts as known at each cutoff, on made-up deliveries."""

from datetime import timedelta

from tests.factories import T0, definitions, events, hours_of, planned, ts
from wattscore.config import RunWindow
from wattscore.operators.analytics import meter_plan_as_of
from wattscore.operators.deliveries import forecast_as_known, known_forecasts
from wattscore.operators.plan_log import plan_history

WINDOW = RunWindow("2024-01-10 00:00:00", "2024-01-10 23:00:00", None)
SCHEMA = "delivery_id long, group_id long, ts timestamp_ntz, provider_id int, forecast_type int, delivered timestamp_ntz, value double"


def log(spark, rows):
    return spark.createDataFrame([(k, 1, at, 1, 3, delivered, value) for k, at, delivered, value in rows], SCHEMA)


def days(spark):
    """Local time is an hour ahead of UTC, and planning for a day ends at 10:00 on the day before."""
    return planned(spark, [(1, 1, 5, 9, T0, 60, 36_000_000, 3_600_000, hours_of(lambda h: [100.0]))])


def test_cutoffs_follow_the_local_day(spark):
    at = ts("2024-01-10 12:00:00")  # 13:00 local
    found = {r.horizon: r.cutoff for r in forecast_as_known(log(spark, [(1, at, T0 - timedelta(days=9), 1.0)]), days(spark), WINDOW).collect()}
    assert found == {"baf": at, "da": ts("2024-01-09 09:00:00"), "i2": ts("2024-01-10 11:00:00"), "i3": ts("2024-01-10 07:00:00"), "i4": ts("2024-01-10 11:00:00")}
    at = ts("2024-01-10 23:00:00")  # midnight of the next local day
    found = {r.horizon: r.cutoff for r in forecast_as_known(log(spark, [(1, at, T0 - timedelta(days=9), 1.0)]), days(spark), WINDOW).collect()}
    assert found == {"baf": at} | dict.fromkeys(("da", "i2", "i3", "i4"), ts("2024-01-10 09:00:00"))


def test_late_deliveries_change_nothing_earlier(spark):
    at = ts("2024-01-10 12:00:00")
    first = [(1, at, ts("2024-01-09 08:00:00"), 10.0), (2, at, ts("2024-01-09 09:00:00"), 11.0), (3, at, ts("2024-01-09 09:00:00"), None), (4, at, None, 12.0)]
    values = lambda rows: known_forecasts(log(spark, rows), days(spark), WINDOW).select("baf", "da", "i2", "i3", "i4").collect()
    assert [tuple(r) for r in values(first)] == [(None,) * 5]  # the last one in time has no value
    late = first + [(5, at, ts("2024-01-10 07:00:00.000001"), 20.0), (6, at, ts("2024-01-10 11:30:00"), 30.0), (7, at, ts("2024-01-11 00:00:00"), 40.0)]
    assert [tuple(r) for r in values(late)] == [(30.0, None, 20.0, None, 20.0)]
    assert values([(7, at, ts("2024-01-11 00:00:00"), 40.0)]) == []


def test_plan_history_gives_the_plan_of_any_instant(spark):
    change = lambda k, value, first, last, modified: (k, 50, value, first, last, None, None, None, modified)
    log_ = events(spark, [
        change(1, 80.0, T0, T0 + timedelta(hours=3), ts("2024-01-01 00:00:00")), change(2, 80.0, T0, T0 + timedelta(hours=2), ts("2024-01-02 00:00:00.5")),
        change(4, None, T0, T0 + timedelta(hours=2), ts("2024-01-03 00:00:00")), change(3, 5.0, T0, T0 + timedelta(hours=2), ts("2024-01-03 00:00:00")),
        change(5, 1.0, T0, None, ts("2024-01-04 00:00:00")), change(6, 1.0, T0, T0, None)])
    defs = definitions(spark, [(50, 5, 11)])
    history = plan_history(log_, defs, WINDOW).collect()
    assert len(history) == 3 * 3 + 1
    for instant in ("2023-12-31 00:00:00", "2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-02 00:00:00.5", "2024-01-03 00:00:00", "2025-01-01 00:00:00"):
        known = {(r.meter_id, r.ts, r.value, r.event_id, r.known_from) for r in history if r.known_from <= ts(instant) and (r.known_to is None or r.known_to > ts(instant))}
        assert known == {tuple(r) for r in meter_plan_as_of(log_, defs, instant, WINDOW).select("meter_id", "ts", "value", "event_id", "modified").collect()}
