"""Forecast comparisons on made-up reports."""

import itertools
import re
import sys
from datetime import datetime, timedelta

import numpy as np
import pytest

from wattscore.operators.skill import forecast_bands, forecast_combination, least_squares_weights, persistence_skill, portfolio_netting
from wattscore.sources.schemas import REPORT, REPORT_COLUMNS


def report(spark, rows):
    """Rows of (group, ts, provider, type, metered, day-ahead forecast)."""
    out = []
    for group, at, provider, kind, metered, forecast in rows:
        values = dict.fromkeys(REPORT_COLUMNS)
        error = None if forecast is None else forecast - metered
        values |= {"group_id": group, "ts": at, "provider_id": provider, "forecast_type": kind, "metered": metered,
                   "forecast_da": forecast, "error_da": error, "abs_error_da": None if error is None else abs(error)}
        out.append(tuple(values[c] for c in REPORT_COLUMNS))
    return spark.createDataFrame(out, REPORT)


def grid_best(products, step):
    """The least value of all weights on a grid."""
    count, parts = len(products), round(1 / step)
    grid = (np.array(c) / parts for c in itertools.product(range(parts + 1), repeat=count) if sum(c) == parts)
    return min(w @ products @ w for w in grid)


def test_weights_are_the_best_of_all():
    pick = np.random.default_rng(2)
    for k in range(60):
        count = 1 + k % 4
        errors = pick.normal(size=(30, count)) * pick.uniform(0.1, 5, count) + pick.normal(size=(30, 1)) * (k % 3)
        if k % 5 == 0:
            errors[:, -1] = errors[:, 0]
        products = errors.T @ errors
        weights = least_squares_weights(products)
        assert (weights >= 0).all() and weights.sum() == pytest.approx(1)
        assert weights @ products @ weights <= grid_best(products, 0.05) + 1e-9
        # No small move towards another provider helps.
        assert (products @ weights >= weights @ products @ weights - 1e-6 * np.trace(products)).all()
    assert least_squares_weights(np.zeros((2, 2))).sum() == 1


def test_combination_learns_from_early_hours_only(spark):
    start = datetime(2025, 3, 31)
    rows = []
    for h in range(48):
        at, metered, train = start + timedelta(hours=h), 10.0 + h, h < 24
        # Before the split the two are wrong in opposite ways, later both are far too high.
        rows += [(1, at, 1, 3, metered, metered + (2 if train else 6)), (1, at, 2, 3, metered, metered - (1 if train else -3))]
        rows += [(2, at, 1, 3, metered, metered)] if train else []
    rows += [(1, start, 1, 3, 10.0, 14.0), (1, start, 2, 6, 10.0, 99.0), (1, start + timedelta(hours=50), 1, 3, 5.0, 5.0), (1, start, 2, 3, 10.0, None)]
    rows[0] = (1, start, 1, 3, 10.0, 10.0)  # averaged with the repeated row: 12
    found = {r.provider_id: r for r in forecast_combination(report(spark, rows)).collect()}
    assert set(found) == {1, 2} and {r.group_id for r in found.values()} == {1}
    assert (found[1].train_hours, found[1].test_hours) == (24, 24)
    assert found[1].weight == pytest.approx(1 / 3) and found[2].weight == pytest.approx(2 / 3)
    assert found[1].rmse == pytest.approx(6) and found[2].rmse == pytest.approx(3) and found[1].combined_rmse == pytest.approx(4)


def test_combination_with_missing_forecasts(spark):
    """A missing forecast is capped at the largest number: its provider gets no weight, unless all miss the hour."""
    start, largest = datetime(2025, 3, 31), sys.float_info.max
    rows = []
    for h in range(48):
        at, train = start + timedelta(hours=h), h < 24
        for provider, error in ((1, 2.0 if train else 6.0), (2, -1.0 if train else 3.0), (3, 0.0)):
            missing = h == 5 or (h in (7, 30) and provider == 3)
            rows.append((1, at, provider, 3, 10.0, largest if missing else 10.0 + error))
    found = {r.provider_id: r for r in forecast_combination(report(spark, rows)).collect()}
    assert {(r.train_hours, r.test_hours) for r in found.values()} == {(24, 24)}
    assert [found[p].weight for p in (1, 2, 3)] == pytest.approx([1 / 3, 2 / 3, 0])
    assert [found[p].rmse for p in (1, 2, 3)] == pytest.approx([6, 3, largest / 24 ** 0.5]) and found[1].combined_rmse == pytest.approx(4)


def test_persistence_compares_the_same_hours(spark):
    at = datetime(2025, 3, 10)
    rows = report(spark, [(1, at, 1, 3, 10.0, 12.0), (1, at + timedelta(hours=1), 1, 3, 10.0, 11.0), (1, at, 2, 3, 10.0, None)])
    metered = spark.createDataFrame([(1, at - timedelta(hours=48), 6.0), (1, at - timedelta(hours=47), float("nan"))], "group_id long, ts timestamp_ntz, metered double")
    assert [tuple(r) for r in persistence_skill(rows, metered).collect()] == [(1, 1, 3, "da", 1, 2.0, 4.0, 0.5)]


def test_bands_know_earlier_errors_only(spark):
    start = datetime(2025, 3, 1, 7)
    rows = [(1, start + timedelta(days=d), 1, 3, 100.0, 100.0 + d) for d in range(12)]
    before = forecast_bands(report(spark, rows)).collect()
    assert [(r.ts.day, r.history, r.lower, r.upper, r.inside) for r in before] == [(12, 10, 103.0, 111.0, False)]
    changed = rows[:10] + [(*rows[10][:5], 500.0), rows[11], (1, start + timedelta(days=12), 1, 3, 100.0, -900.0)]
    after = forecast_bands(report(spark, changed)).collect()
    assert [r for r in after if r.ts.day == 12] == before


def test_netting_moves_an_hour_once_for_all_portfolios(spark):
    at = datetime(2025, 3, 10)
    rows = report(spark, [(1, at, 1, 3, 10.0, 14.0), (2, at, 1, 3, 10.0, 7.0), (2, at + timedelta(hours=1), 1, 3, 10.0, sys.float_info.max)])
    meter = spark.createDataFrame([(1, 1, 1, "ES", " Sol"), (2, 2, 1, "es ", "")], "meter_id long, group_id long, status int, country string, client string")
    netted = portfolio_netting(rows, meter)
    assert {(r.level, r.portfolio, r.horizon): (r.hours, r.gross, r.net) for r in netted.collect()} == {
        ("all", "all", "da"): (1, 7.0, 1.0), ("country", "es", "da"): (1, 7.0, 1.0), ("client", "sol", "da"): (1, 4.0, 4.0)}
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", netted._jdf.queryExecution().executedPlan().toString())
    assert dealt and not any("portfolio#" in keys and "ts#" in keys for keys in dealt)
