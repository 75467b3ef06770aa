"""KPI shapes on odd rows, approximate aggregates within their bounds, job-run operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kpiguard.operators import job_runs, kpis
from kpiguard.plans import jobs
from kpiguard.plans.reference_sql import REFERENCE_SQL
from tests.helpers import data_dir, duck, same_rows

ADS = ("ad_id_pk bigint, ad_id_nk bigint, seller_id_fk bigint, category_id_fk int, platform_id_fk int, "
       "creation_date timestamp_ntz, approval_date timestamp_ntz")


def test_approved_and_listed_ad_counts_twice(spark):
    day = dt.datetime(2025, 3, 5, 10, 0)
    ads = spark.createDataFrame([(1, 77, 500, 3, 1, day, day), (2, 78, None, 3, 1, day, day)], ADS)
    pro = spark.createDataFrame([(500, 3), (500, 3), (None, 3)], "seller_id_fk bigint, category_id_fk int")
    bulk = spark.createDataFrame([(" 077", day), ("77", day), (None, day), ("x", day)],
                                 "ad_id_nk string, list_time timestamp_ntz")
    rows = kpis.new_ads_total(ads, pro, bulk, None, None).collect()
    # Ad 1: two professional matches plus one distinct listing; ad 2: one private.
    assert [(r.variation, r.value) for r in rows] == [("Desktop", 4)]
    classes = sorted(tuple(r) for r in kpis.ads_class_counts(ads, pro, None, None).collect())
    assert classes == [(day.date(), "Desktop", "NaPri", 1, 0), (day.date(), "Desktop", "NaPro", 0, 2)]


KPI_JOBS = sorted(name for name in REFERENCE_SQL if name.startswith("kpi_") and name != "kpi_recompute_drift")


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.mark.parametrize("name", KPI_JOBS + ["ads_class_counts", "bulk_listed_ads", "series_directory",
                                             "kpi_history_validation", "job_run_stats", "lookup_catalog"])
def test_odd_rows_match_reference_sql(spark, odd, name):
    expected = duck(odd).sql(REFERENCE_SQL[name]).fetchall()
    ok, why = same_rows(getattr(jobs, name)(spark, odd).collect(), expected)
    assert ok, f"{name}: {why}"


def test_detector_fails_on_conflicting_odd_history(spark, odd):
    with pytest.raises(Exception, match="conflicting KPI history rows"):
        jobs.backtest_verdicts(spark, odd).collect()


def test_approximate_distinct_within_five_percent(spark):
    folder = data_dir("sf0.1")
    exact = {(r.dt_day, r.platform): r.n_ads for r in jobs.bulk_listed_ads(spark, folder).collect()}
    approx = {(r.dt_day, r.platform): r.n_ads_approx for r in jobs.approx_distinct_bulk_listed(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, (key, n, approx[key])


def test_duration_percentiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    records = job_runs.distinct_records(spark.read.parquet(f"{folder}/job_history.parquet"))
    got = {(r.project_name, r.job_name): r for r in job_runs.duration_percentiles(records).collect()}
    durations = {}
    for r in records.where("date_ended IS NOT NULL").select(
            "project_name", "title", job_runs.run_duration(F.col("date_started"), F.col("date_ended")).alias("s")
    ).collect():
        durations.setdefault((r.project_name, r.title), []).append(r.s)
    assert set(got) == set(durations)
    for key, values in durations.items():
        values.sort()
        n = len(values)
        assert got[key].runs == n
        for q, value in ((0.5, got[key].p50), (0.95, got[key].p95)):
            low = values[max(0, math.ceil((q - 0.01) * n) - 1)]
            high = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert low <= value <= high, (key, q, value, low, high)


def test_latest_runs_equal_a_full_sort(spark):
    folder = data_dir("sf0.01")
    records = job_runs.distinct_records(spark.read.parquet(f"{folder}/job_history.parquet"))
    n = 7
    got = sorted(r.execution.id for r in job_runs.latest_runs(records, n, salt_buckets=4).collect())
    by_project = {}
    for r in records.collect():
        by_project.setdefault(r.project_name, []).append(r)
    want = []
    for rows in by_project.values():
        rows.sort(key=lambda r: (r.date_started, r.execution.id), reverse=True)
        want += [r.execution.id for r in rows[:n]]
    assert got == sorted(want)


def test_bulk_load_lines(spark):
    # Made-up runs with a null, a newline and backslashes in the text.
    runs = spark.createDataFrame(
        [("p", "ok", "a\\b", dt.datetime(2025, 1, 2, 3, 4, 5, 678000), None, "line1\nline2", 9, None, 1.23456)],
        "project_name string, status string, job_name string, date_init timestamp_ntz, date_end timestamp_ntz, "
        "summary string, id_execution bigint, permalink string, time_execution double")
    plain = job_runs.bulk_load_lines(runs).first().line
    stripped = job_runs.bulk_load_lines(runs, strip_backslashes=True).first().line
    assert plain == "p\tok\ta\\b\t2025-01-02 03:04:05.678\t\\N\tline1\\nline2\t9\t\\N\t1.235"
    assert stripped == "p\tok\tab\t2025-01-02 03:04:05.678\t\\N\tline1\\nline2\t9\t\\N\t1.235"
