"""Detector behaviour on small histories built here, and its invariants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiguard.functions.verdicts import tolerance_breach
from kpiguard.operators.detector import DetectorSettings, detect_anomalies, detect_range

D = dt.date(2025, 1, 10)
HISTORY = ("dt_day date, kpi string, variation string, value bigint, anomaly boolean, "
           "insert_time timestamp_ntz, report_day date")


def history(spark, series: dict, end: dt.date = D):
    """Rows of consecutive days ending at ``end``; None is a missing row, 'n*' a flagged value n."""
    rows = []
    for (kpi, variation), values in series.items():
        for i, v in enumerate(values):
            if v is None:
                continue
            day = end - dt.timedelta(days=len(values) - 1 - i)
            flagged = isinstance(v, str)
            rows.append((day, kpi, variation, int(str(v).rstrip("*")), flagged, None, day))
    return spark.createDataFrame(rows, HISTORY)


WEEKLESS = DetectorSettings(tolerance=0.25, seasonality=1, history_length=28)
OTHER = {("B", "other"): [100] * 10}

# (name, values of series A, with the other series, expected (target offset, actual, expected, status, stale)).
CASES = [
    ("leading zeros", [0, 0, 10, 20, 30], True, (0, 30, 30.0, "ok", False)),
    ("flagged spike", [10, 10, "100*", 10, 10], True, (0, 10, 10.0, "ok", False)),
    ("flag on the check day", [10, 10, 10, "50*"], True, (0, 50, 10.0, "anomaly", False)),
    ("series vanishes", [10, 10, 10, None], True, (0, 0, 10.0, "anomaly", False)),
    ("vanishes with no other series", [10, 10, 10, None], False, (1, 10, 10.0, "ok", True)),
    ("gap", [10, 20, None, 40, 50], True, (0, 50, 35.0, "anomaly", False)),
    ("gap with no other series", [10, 20, None, 40, 50], False, (0, 50, 50.0, "ok", False)),
    ("running sum returns to zero", [5, -5, 5, 5], True, (0, 5, 5.0, "ok", False)),
]


@pytest.mark.parametrize("name,values,with_other,want", CASES, ids=[c[0] for c in CASES])
def test_series_preparation(spark, name, values, with_other, want):
    series = {("A", "x"): values, **(OTHER if with_other else {})}
    row = detect_anomalies(history(spark, series), D, settings=WEEKLESS).where("kpi = 'A'").first()
    offset, actual, expected, status, stale = want
    assert row.target_day == D - dt.timedelta(days=offset)
    assert row.actual == actual
    assert row.expected == pytest.approx(expected, abs=1e-9)
    assert row.status == status and row.stale == stale
    assert row.is_anomaly == (status == "anomaly")


def test_no_data_and_not_enough_data(spark):
    series = {("A", "zeros"): [0, 0, 0], ("A", "short"): [0, 10, 20], **OTHER}
    rows = {r.variation: r for r in detect_anomalies(history(spark, series), D, settings=WEEKLESS).collect()}
    zeros, short = rows["zeros"], rows["short"]
    assert zeros.status == "no_data" and zeros.target_day is None and zeros.expected is None
    assert zeros.is_anomaly is False
    assert short.status == "not_enough_data" and short.n_train == 1 and short.expected is None
    assert short.actual == 20 and short.is_anomaly is False


# (actual, expected, tolerance, alert).
TOLERANCE_CASES = [
    (125, 100.0, 0.25, False),
    (126, 100.0, 0.25, True),
    (80, 100.0, 0.25, False),
    (79, 100.0, 0.25, True),
    (0, 0.0, 0.25, False),
    (0, -5.0, 0.25, False),
    (0, 5.0, 2.0, True),
    (5, 0.0, 2.0, True),
]


def test_tolerance_rule(spark):
    df = spark.createDataFrame(TOLERANCE_CASES, "actual bigint, expected double, tolerance double, alert boolean")
    got = df.select("alert", tolerance_breach(F.col("actual"), F.col("expected"), F.col("tolerance")).alias("b"))
    for row in got.collect():
        assert row.b == row.alert


def test_exact_repeats_count_once_and_conflicts_fail(spark):
    base = history(spark, {("A", "x"): [10, 11, 12, 13, 14], **OTHER})
    repeated = base.unionByName(base.where("kpi = 'A'"))
    once = detect_anomalies(base, D, settings=WEEKLESS).collect()
    twice = detect_anomalies(repeated, D, settings=WEEKLESS).collect()
    assert sorted(once) == sorted(twice)
    conflict = base.unionByName(base.where("kpi = 'A' AND report_day = DATE'2025-01-08'")
                                .withColumn("value", F.col("value") + 1))
    with pytest.raises(Exception, match="conflicting KPI history rows"):
        detect_anomalies(conflict, D, settings=WEEKLESS).collect()


def test_settings_fall_back_one_by_one(spark):
    series = {("A", "x"): [10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 110, 300], **OTHER}
    params = spark.createDataFrame([("A", None, 1, 3)],
                                   "kpi string, tolerance double, seasonality int, history_length int")
    row = detect_anomalies(history(spark, series), D, params=params).where("kpi = 'A'").first()
    # history_length 3 keeps 4 rows (3 training), seasonality 1, default tolerance 0.1.
    assert row.n_train == 3
    assert row.expected == pytest.approx(120.0)
    assert row.is_anomaly


def test_silenced_series_are_left_out(spark):
    h = history(spark, {("A", "x"): [10, 10, 10, 50], **OTHER})
    rows = detect_anomalies(h, D, settings=WEEKLESS, silenced=[("A", "x")]).collect()
    assert [(r.kpi, r.variation) for r in rows] == [("B", "other")]


def test_selection_shapes_the_day_axis(spark):
    h = history(spark, {("A", "x"): [10, 10, 10, None], **OTHER})
    alone = detect_anomalies(h, D, settings=WEEKLESS, selected=["A"]).first()
    together = detect_anomalies(h, D, settings=WEEKLESS, selected=["A", "B"]).where("kpi = 'A'").first()
    assert alone.stale and alone.status == "ok"
    assert not together.stale and together.status == "anomaly"


def test_backtest_equals_its_daily_checks(spark):
    series = {("A", "x"): [5, 7, None, 9, 12, 0, 14, 15, "30*", 17, 18, 25],
              ("B", "y"): [1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144],
              ("C", "z"): [None, None, None, 4, 4, 4, 4, 40, 4, 4, None, None]}
    h = history(spark, series)
    first, last = D - dt.timedelta(days=8), D + dt.timedelta(days=2)
    backtest = sorted(detect_range(h, first, last, settings=WEEKLESS).collect())
    daily = []
    day = first
    while day <= last:
        daily += detect_anomalies(h, day, settings=WEEKLESS).collect()
        day += dt.timedelta(days=1)
    assert backtest == sorted(daily)


def test_row_order_and_partition_count_change_nothing(spark):
    series = {("A", "x"): [5, 7, None, 9, 12, 0, 14, 15, "30*", 17, 18, 25],
              ("B", "y"): [1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144]}
    h = history(spark, series)
    first, last = D - dt.timedelta(days=6), D
    want = sorted(detect_range(h, first, last, settings=WEEKLESS).collect())
    shuffled = h.orderBy(F.rand(11)).repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        got = sorted(detect_range(shuffled, first, last, settings=WEEKLESS).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == want
