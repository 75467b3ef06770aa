"""Forecasts that add up: a case worked by hand and a search for anything better."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from kpiguard.operators.detector import detect_anomalies
from kpiguard.operators.total_forecast import reconcile

BASES = "kpi string, variation string, base double"


def test_reconciled_by_hand(spark):
    rows = [("K", "a", 10.0), ("K", "b", 20.0), ("K", None, 36.0),  # 6 too few: each part and the total give 2
            ("Z", "a", 1.0), ("Z", "b", 9.0), ("Z", None, 1.0),  # the small part ends at 0; 8 too many for two: 4 each
            ("N", "a", 0.0), ("N", "b", 0.0), ("N", None, 0.0), ("S", "a", 1.0), ("S", "b", 2.0), ("S", None, 3.0)]
    got = {(r.kpi, r.variation): r.forecast for r in reconcile(spark.createDataFrame(rows, BASES)).collect()}
    assert got == {("K", "a"): 12, ("K", "b"): 22, ("K", None): 34, ("Z", "a"): 0, ("Z", "b"): 5, ("Z", None): 5,
                   ("N", "a"): 0, ("N", "b"): 0, ("N", None): 0, ("S", "a"): 1, ("S", "b"): 2, ("S", None): 3}


def test_no_small_change_comes_closer(spark):
    rng = random.Random(8)
    rows = [(f"K{k}", v, float(rng.choice([0, rng.randint(0, 9), rng.randint(0, 60)]))) for k in range(60) for v in [None, *"abcdef"[: rng.randint(2, 6)]]]
    by_kpi: dict[str, list] = {}
    for r in reconcile(spark.createDataFrame(rows, BASES)).collect():
        by_kpi.setdefault(r.kpi, []).append((r.variation, r.base, r.forecast))
    for found in by_kpi.values():
        total = next(r for r in found if r[0] is None)
        parts = [r for r in found if r[0] is not None]
        assert total[2] == pytest.approx(sum(f for _, _, f in parts)) and min(f for _, _, f in found) >= 0
        error = lambda fs: sum((f - b) ** 2 for f, (_, b, _) in zip(fs, parts)) + (sum(fs) - total[1]) ** 2
        best = [f for _, _, f in parts]
        for i in range(len(parts)):
            for step in (0.01, -0.01):
                moved = [f + step * (i == j) for j, f in enumerate(best)]
                assert moved[i] < 0 or error(moved) >= error(best) - 1e-9
