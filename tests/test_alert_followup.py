"""What follows an alert: new or known, its causes, and better settings; and the busiest times of the scheduler."""

from __future__ import annotations

import datetime as dt

import pytest

from kpiguard.operators import job_runs, kpis, reports
from kpiguard.plans import jobs
from tests.helpers import data_dir

DAY = dt.date(2025, 3, 31)


def days_before(n):
    return DAY - dt.timedelta(days=n)


def test_alerts_are_new_until_stored(spark):
    found = spark.createDataFrame(
        [(DAY, "K", "x", 5, 9.0, True), (DAY, "K", "y", 1, 2.0, True), (DAY, "K", "z", 1, 1.0, False)],
        "check_day date, kpi string, variation string, actual bigint, expected double, is_anomaly boolean")
    # Made-up earlier runs: a repeated row, two rows that disagree, and an alert no longer found.
    stored = spark.createDataFrame(
        [(days_before(3), "K", "x", True), (days_before(3), "K", "x", True), (days_before(1), "K", "x", False),
         (DAY, "K", "y", False), (DAY, "K", "y", True), (DAY, "K", "z", True)],
        "check_day date, kpi string, variation string, is_anomaly boolean")
    rows = sorted(tuple(r) for r in reports.new_alerts(found, stored).collect())
    assert rows == [(DAY, "K", "x", 5, 9.0, True, days_before(3)), (DAY, "K", "y", 1, 2.0, False, None)]


def test_drilldown_splits_the_change(spark):
    def ads(day, platform, category, seller, n):
        return [(seller, category, platform, dt.datetime.combine(day, dt.time(23, 59)))] * n
    rows = (ads(DAY, 1, 10, 100, 6) + ads(DAY, 2, None, 100, 2) + ads(days_before(7), 1, 10, 100, 4)
            + ads(days_before(28), 1, 10, 200, 4) + ads(days_before(1), 1, 10, 100, 50) + ads(DAY, 3, 10, 100, 50))
    table = spark.createDataFrame(rows, "seller_id_fk bigint, category_id_fk int, platform_id_fk int, "
                                        "approval_date timestamp_ntz")
    found = sorted(((r.dimension, r.segment or "", r.actual, r.expected, r.change, r.share)
                    for r in kpis.approved_ads_drilldown(table, DAY).collect()))
    assert found == [
        ("category", "", 2, 0.0, 2.0, pytest.approx(1 / 3)), ("category", "10", 6, 2.0, 4.0, pytest.approx(2 / 3)),
        ("platform", "1", 6, 2.0, 4.0, pytest.approx(2 / 3)), ("platform", "2", 2, 0.0, 2.0, pytest.approx(1 / 3)),
        ("seller", "100", 8, 1.0, 7.0, pytest.approx(7 / 6)), ("seller", "200", 0, 1.0, -1.0, pytest.approx(-1 / 6)),
    ]


def test_concurrency_counts_open_runs(spark):
    def at(day, hour, minute=0, second=0):
        return dt.datetime.combine(day, dt.time(hour, minute, second))
    first, second = days_before(1), DAY
    rows = [
        ("a", at(first, 10), at(first, 11)), ("a", at(first, 11), at(first, 12)),  # they touch, but do not overlap
        ("a", at(first, 23), at(second, 1)),  # over midnight
        ("b", at(first, 10, 0, 10), at(first, 10, 0, 20)), ("b", at(first, 10, 0, 15), at(first, 10, 0, 50)),
        ("b", at(first, 9), None), ("b", at(first, 9), at(first, 9)),  # these occupy no time
    ]
    records = spark.createDataFrame(rows, "project_name string, date_started timestamp_ntz, date_ended timestamp_ntz")
    found = sorted(((r.run_day, r.project_name or "", r.runs, r.peak, r.peak_start, r.busy_seconds)
                    for r in job_runs.concurrency(records).collect()))
    assert found == [
        (first, "", 5, 3, at(first, 10, 0, 15), 10_800.0), (first, "a", 3, 1, at(first, 10), 10_800.0),
        (first, "b", 2, 2, at(first, 10, 0, 15), 40.0),
        (second, "", 1, 1, at(second, 0), 3_600.0), (second, "a", 1, 1, at(second, 0), 3_600.0),
    ]


def test_one_seasonality_per_kpi_agrees_with_the_series(spark):
    folder = data_dir("sf0.001")
    span = {"first": dt.date(2025, 4, 1), "last": dt.date(2025, 4, 10)}
    per_series = jobs.seasonality_selection(spark, folder, **span).collect()
    per_kpi = jobs.seasonality_per_kpi(spark, folder, **span).collect()
    for row in per_kpi:
        series = [r for r in per_series if r.kpi == row.kpi]
        assert (row.n_series, row.n_checks) == (len(series), sum(r.n_checks for r in series))
        # No single seasonality beats the best one of each series.
        assert row.mae >= sum(r.mae * r.n_checks for r in series) / row.n_checks - 1e-6
        assert row.mae <= row.current_mae + 1e-6 or row.current_seasonality not in reports.CANDIDATE_SEASONALITIES
    assert {r.kpi for r in per_kpi} == {r.kpi for r in per_series}


@pytest.mark.parametrize("job", [jobs.ok_digest, jobs.forecast_accuracy, jobs.tolerance_calibration,
                                 jobs.seasonality_selection])
def test_report_jobs_take_a_selection(spark, job):
    folder = data_dir("sf0.001")
    span = {"first": dt.date(2025, 4, 1), "last": dt.date(2025, 4, 3)}
    assert job(spark, folder, **span, selected=["no such KPI"]).collect() == []
    column = "kpi" if job is not jobs.ok_digest else "body"
    assert "DAU" not in {r[column] for r in job(spark, folder, **span, ignored=["DAU"]).collect()}
