"""Queries without a SQL statement: checked against brute force on made-up rows."""

import math
import random
from datetime import timedelta


from tests.factories import T0, forecasts, hours_of, metered, raw, ts, validity
from wattscore.config import RunWindow
from wattscore.operators.analytics import approx_error_quantiles, approx_reporting_meters, metered_anomaly_flags, metered_hours
from wattscore.sources.schemas import REPORT, REPORT_COLUMNS


def test_quantiles_within_rank_tolerance(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        err = rng.expovariate(0.1) if i % 50 else float("nan")  # odd rows: NaN errors are skipped
        base = {c: 1.0 for c in REPORT_COLUMNS[4:]}
        base.update({"abs_error_da": err, "abs_error_baf": None if i % 7 == 0 else err / 2})
        rows.append((1, T0 + timedelta(hours=i), 1 + i % 2, 3) + tuple(base[c] for c in REPORT_COLUMNS[4:]))
    report = spark.createDataFrame(rows, REPORT)
    got = {(r["provider_id"], r["horizon"]): r for r in approx_error_quantiles(report).collect()}
    for (provider, horizon), r in got.items():
        col = f"abs_error_{horizon}"
        values = sorted(v[REPORT_COLUMNS.index(col)] for v in rows if v[2] == provider
                        and v[REPORT_COLUMNS.index(col)] is not None and not math.isnan(v[REPORT_COLUMNS.index(col)]))
        n = len(values)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n


def test_reporting_meters_close_to_exact(spark):
    rows = []
    doc = 0
    for group in (1, 2):
        for meter in range(group * 40):
            for day in range(3):
                doc += 1
                values = (lambda h: [None]) if meter % 13 == 0 else (lambda h: [1.0])  # odd rows: no value
                rows.append((doc, group, meter if meter % 17 else -meter - 1, T0 + timedelta(days=day), T0,
                             hours_of(values, 2)))
                if meter % 5 == 0:  # re-delivered copy of the same meter-day
                    doc += 1
                    rows.append((doc, group, meter, T0 + timedelta(days=day), T0, hours_of(lambda h: [2.0], 2)))
    docs = metered(spark, rows)
    got = {(r["group_id"], r["day"]): r["meters"] for r in approx_reporting_meters(docs).collect()}
    exact = {}
    for d, g, m, day, _, hours in rows:
        if m >= 0 and any(s and s["value"] is not None for h in hours for s in h["slots"]):
            exact.setdefault((g, day.date()), set()).add(m)
    assert set(got) == set(exact)
    for key, meters in exact.items():
        assert abs(got[key] - len(meters)) <= 0.05 * len(meters)


def test_anomaly_flags(spark):
    window = RunWindow("2024-01-10 00:00:00", "2024-01-11 00:00:00", None)
    readings = {1: 5.0, 2: -1.0, 3: float("nan"), 4: 50.0, 5: 5.0}  # hour: reading of meter 10
    docs = metered(spark, [
        (1, 1, 10, T0, T0, hours_of(lambda h: [readings.get(h, 5.0 + 0.01 * h)], 24)),
        (2, 1, 11, T0, T0, hours_of(lambda h: [1.0], 24)),  # meter 11 has no validity row
    ])
    caps = raw(spark, [(5, 1, 10, 16, T0, 60, hours_of(lambda h: [0.0] if h == 5 else [20.0])),
                       (6, 1, 11, 16, T0, 60, hours_of(lambda h: [20.0]))])
    valid = validity(spark, [(10, ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00"))])
    fc = forecasts(spark, [(1, T0 + timedelta(hours=h), h, 1, 3, 6.0, 6.0, 6.0, 6.0, 6.0) for h in range(24)])
    got = {(r["meter_id"], r["ts"].hour): set(r["flags"]) for r in
           metered_anomaly_flags(metered_hours(docs, window), caps, valid, fc, window).collect()}
    assert "negative" in got[(10, 2)]
    assert "not_finite" in got[(10, 3)]
    assert {"above_capacity", "history_outlier", "above_group_forecast"} <= got[(10, 4)]
    assert "above_capacity" in got[(10, 5)]  # output while capacity is zero
    # Meter 11 has no validity row; the group-level flag of hour 4 reaches it too.
    assert all("no_valid_capacity" in f for (m, _), f in got.items() if m == 11)
    assert got[(11, 4)] == {"no_valid_capacity", "above_group_forecast"}
    assert got[(11, 7)] == {"no_valid_capacity"}
    assert (10, 7) not in got  # an ordinary hour is not flagged
