"""The hand-computed example: availability by horizon and the 32-column row."""

import pytest

from tests.factories import ts, worked_example
from wattscore.config import RunWindow
from wattscore.operators.availability import availability_by_horizon
from wattscore.plans.report import accuracy_report

WINDOW = RunWindow("2024-01-10 00:00:00", "2024-01-10 23:00:00", "2024-01-01 00:00:00")


def test_availability_by_horizon(spark):
    inp = worked_example(spark)
    rows = availability_by_horizon(inp.planned_doc, inp.availability_event, inp.series_definition, WINDOW)
    got = {r["ts"]: r for r in rows.collect()}
    expected = {
        ts("2024-01-10 05:00:00"): (60, 60, 60, 60),
        ts("2024-01-10 17:00:00"): (60, 50, 30, 10),
        ts("2024-01-10 23:00:00"): (50, 50, 50, 50),
    }
    for at, (da, i2, i3, i4) in expected.items():
        r = got[at]
        assert (r["availability_da"], r["availability_i2"], r["availability_i3"], r["availability_i4"]) == \
            pytest.approx((da, i2, i3, i4))
    assert got[ts("2024-01-10 17:00:00")]["availability_actual"] == pytest.approx(70.0)


def test_report_row(spark):
    inp = worked_example(spark)
    rows = {r["forecast_type"]: r for r in accuracy_report(inp, WINDOW).collect()}
    assert set(rows) == {3, 6}
    p50 = rows[3]
    assert p50["metered"] == pytest.approx(40.0)
    assert p50["capacity"] == pytest.approx(100.0)
    assert p50["grid_limit"] == pytest.approx(50.0)
    assert p50["availability_actual"] == pytest.approx(70.0)
    expected = {  # horizon: (forecast, error, cap_error)
        "baf": (55, 15, 0.15), "da": (50, 10, 0.10), "i2": (45, 5, 0.05),
        "i3": (24, -16, -0.16), "i4": (7, -33, -0.33),
    }
    for h, (f, e, c) in expected.items():
        assert p50[f"forecast_{h}"] == pytest.approx(f)
        assert p50[f"error_{h}"] == pytest.approx(e)
        assert p50[f"abs_error_{h}"] == pytest.approx(abs(e))
        assert p50[f"cap_error_{h}"] == pytest.approx(c)
    adjusted = rows[6]
    for h in ("da", "i2", "i3", "i4"):
        assert adjusted[f"forecast_{h}"] == pytest.approx(50.0)
        assert adjusted[f"error_{h}"] == pytest.approx(10.0)
