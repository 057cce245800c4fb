"""Small hand-built inputs for tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta

from wattscore.plans.report import ReportInputs
from wattscore.sources import schemas

T0 = datetime(2024, 1, 10)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def hours_of(per_hour, n=24):
    """Hours array from a function of the hour index returning slot values
    (or None for a null slots array)."""
    out = []
    for h in range(n):
        values = per_hour(h)
        out.append(None if values is None else {"slots": [
            None if v is ... else {"value": v, "modified": T0} for v in values]})
    return out


def planned(spark, rows):
    """rows: (doc_id, group_id, meter_id, series_type, day, slot_minutes, day_ahead_ms, utc_offset_ms, hours)."""
    return spark.createDataFrame(rows, schemas.PLANNED_DOC)


def raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_SERIES_DOC)


def metered(spark, rows):
    return spark.createDataFrame(rows, schemas.METERED_DOC)


def events(spark, rows):
    return spark.createDataFrame(rows, schemas.AVAILABILITY_EVENT)


def forecasts(spark, rows):
    return spark.createDataFrame(rows, schemas.FORECAST)


def meters(spark, rows):
    return spark.createDataFrame(
        rows, "meter_id bigint, group_id bigint, status int, country string, client string, meter_class string")


def validity(spark, rows):
    return spark.createDataFrame(rows, "meter_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz")


def definitions(spark, rows):
    return spark.createDataFrame(rows, "series_id bigint, meter_id bigint, series_type int")


def worked_example(spark) -> ReportInputs:
    """Group 1 with meters 10 and 11 on 2024-01-10: 15-minute slots, UTC
    offset +1 h, day-ahead time 10 h; five plan revisions."""
    day = T0
    off, lat = 3_600_000, 36_000_000

    def avail(meter):
        def per_hour(h):
            if h == 17:
                return [100.0, 100.0, 80.0, None] if meter == 10 else [70.0, 70.0, 35.0, 35.0]
            return [100.0] * 4
        return per_hour

    def cap(meter):
        def per_hour(h):
            if h == 17 and meter == 10:
                return [60.0, 60.0, 58.0, None]
            return [60.0] * 4 if meter == 10 else [40.0] * 4
        return per_hour

    planned_rows = [
        (1, 1, 10, 9, day, 15, lat, off, hours_of(avail(10))),
        (2, 1, 11, 9, day, 15, lat, off, hours_of(avail(11))),
        (3, 1, 10, 10, day, 15, lat, off, hours_of(lambda h: [12.5] * 4)),
    ]
    raw_rows = [
        (11, 1, 10, 16, day, 15, hours_of(cap(10))),
        (12, 1, 11, 16, day, 15, hours_of(cap(11))),
    ]
    metered_rows = [
        (21, 1, 10, day, day + timedelta(days=1), hours_of(lambda h: [25.0 if h == 17 else 1.0], 24)),
        (22, 1, 11, day, day + timedelta(days=1), hours_of(lambda h: [15.0 if h == 17 else 1.0], 24)),
    ]
    valid_from, valid_to = ts("2024-01-10 10:00:00"), ts("2024-01-10 20:00:00")
    ref_from, ref_to = ts("2024-01-10 00:00:00"), ts("2024-01-10 23:00:00")
    event_rows = [
        (1, 100, 80.0, valid_from, valid_to, ref_from, ref_to, ts("2024-01-08 12:00:00"), ts("2024-01-08 12:00:00")),
        (2, 100, 60.0, valid_from, valid_to, ref_from, ref_to, ts("2024-01-08 12:00:00"), ts("2024-01-10 06:00:00")),
        (3, 100, 20.0, valid_from, valid_to, ref_from, ref_to, ts("2024-01-08 12:00:00"), ts("2024-01-10 12:00:00")),
        (4, 101, 40.0, valid_from, valid_to, ref_from, ref_to, ts("2024-01-08 12:00:00"), ts("2024-01-09 09:00:00")),
        (5, 101, 0.0, valid_from, valid_to, ref_from, ref_to, ts("2024-01-08 12:00:00"), ts("2024-01-10 16:00:00")),
    ]
    at = ts("2024-01-10 17:00:00")
    forecast_rows = [
        (1, at, 17, 1, ft, 55.0, 100.0, 90.0, 80.0, 70.0) for ft in (1, 3, 6)
    ]
    return ReportInputs(
        forecast=forecasts(spark, forecast_rows),
        availability_event=events(spark, event_rows),
        series_definition=definitions(spark, [(100, 10, 11), (101, 11, 11)]),
        meter=meters(spark, [(10, 1, 1, "ES", "A", "SOLAR"), (11, 1, 2, "ES", "A", "SOLAR")]),
        meter_validity=validity(spark, [(10, ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00")),
                                        (11, ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00"))]),
        planned_doc=planned(spark, planned_rows),
        raw_series_doc=raw(spark, raw_rows),
        metered_doc=metered(spark, metered_rows),
    )
