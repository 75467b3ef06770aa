"""The closed-form forecast against an independent least-squares solve."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from kpiguard.operators.detector import fit_forecasts

GRID_SCHEMA = ("check_day date, kpi string, variation string, report_day date, value bigint, kept boolean, "
               "is_target boolean, t int, seasonality int, n_usable int, target_day date, history_length int, "
               "tolerance double")
DAY0 = dt.date(2025, 3, 1)


def grid_rows(name: str, train_t: list[int], train_y: list[int], target_t: int, seasonality: int):
    """Grid rows of one series: training days at train_t, the target at target_t (days from the first)."""
    target_day = DAY0 + dt.timedelta(days=target_t)
    rows = []
    for t, y in zip(train_t, train_y):
        day = DAY0 + dt.timedelta(days=t)
        rows.append((target_day, name, "v", day, int(y), True, False, t - target_t, seasonality,
                     len(train_t) + 1, target_day, 28, 0.1))
    rows.append((target_day, name, "v", target_day, 0, True, True, 0, seasonality, len(train_t) + 1, target_day,
                 28, 0.1))
    return rows


def lstsq_forecast(train_t, train_y, target_t, seasonality):
    """Centred minimum-norm least squares on [one-hot season, t], as a linear model with intercept."""
    t = np.asarray(train_t, dtype=float)
    y = np.asarray(train_y, dtype=float)
    x = np.zeros((len(t), seasonality + 1))
    x[np.arange(len(t)), t.astype(int) % seasonality] = 1.0
    x[:, -1] = t
    mean_x, mean_y = x.mean(axis=0), y.mean()
    coef = np.linalg.lstsq(x - mean_x, y - mean_y, rcond=None)[0]
    target = np.zeros(seasonality + 1)
    target[int(target_t) % seasonality] = 1.0
    target[-1] = target_t
    return max(float(mean_y + (target - mean_x) @ coef), 0.0)


# Worked cases: (seasonality, training t, training y, target t, expected).
WORKED = [
    (7, list(range(14)), [100, 107, 114, 121, 128, 80, 72, 114, 121, 128, 135, 142, 94, 86], 14, 128.0),
    (7, [0, 1, 7, 8], [10, 30, 24, 44], 9, 37.0),
    (7, list(range(7)), [10, 20, 30, 40, 50, 60, 70], 7, 77.586207),
    (7, [0, 1], [10, 20], 2, 20.0),
    (1, [0, 1, 2], [50, 30, 10], 3, 0.0),
]


def test_worked_forecasts(spark):
    rows = []
    for i, (s, ts, ys, target, _) in enumerate(WORKED):
        rows += grid_rows(f"case{i}", ts, ys, target, s)
    out = {r.kpi: r.expected for r in fit_forecasts(spark.createDataFrame(rows, GRID_SCHEMA)).collect()}
    for i, (s, ts, ys, target, want) in enumerate(WORKED):
        assert out[f"case{i}"] == pytest.approx(want, abs=1e-6), (i, out[f"case{i}"])
        assert out[f"case{i}"] == pytest.approx(lstsq_forecast(ts, ys, target, s), abs=1e-6)


def test_random_series_match_minimum_norm_least_squares(spark):
    rng = np.random.default_rng(7)
    cases, rows = [], []
    for i in range(400):
        seasonality = int(rng.choice([1, 2, 3, 7, 14, 30]))
        n_rows = int(rng.integers(3, 30))
        days = np.sort(rng.choice(np.arange(29), size=n_rows, replace=False))
        days = days - days[0]
        train_t, target_t = [int(d) for d in days[:-1]], int(days[-1])
        train_y = [int(v) for v in rng.integers(-50, 500, size=len(train_t))]
        cases.append((f"r{i}", train_t, train_y, target_t, seasonality))
        rows += grid_rows(f"r{i}", train_t, train_y, target_t, seasonality)
    out = {r.kpi: r.expected for r in fit_forecasts(spark.createDataFrame(rows, GRID_SCHEMA)).collect()}
    for name, ts, ys, target, s in cases:
        want = lstsq_forecast(ts, ys, target, s)
        assert out[name] == pytest.approx(want, rel=1e-9, abs=1e-6), (name, s, ts, ys, target)
