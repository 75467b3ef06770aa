"""Scheduler jobs over time: which ones became slower, and which ones explain missing KPI days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiguard.functions.columns import day_in_range, run_duration
from kpiguard.operators.history import missing_report_days

JOB = ["project_name", "job_name"]
# KPI values are due at this time on the day after their report day.
DUE = dt.timedelta(hours=10, minutes=30)

RECENT_DAYS, EARLIER_DAYS = 7, 28
QUANTILES = {"p50": 0.5, "p95": 0.95}
SKETCH_K = 2048  # a rank error well below 0.5%; exact up to this many runs


def job_slowdowns(records: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Durations of each job's runs in the week up to every day of [first, last], beside the four weeks before it.

    Every day is summarised once, by its number of runs and a mergeable quantile sketch; the windows of all
    check days are put together from these summaries. Only jobs with runs in both windows get a row. Runs without
    an end, or with one before their start, are left out.
    """
    start = first - dt.timedelta(days=RECENT_DAYS + EARLIER_DAYS - 1)
    runs = records.where(day_in_range("date_started", start, last, is_timestamp=True) & (F.col("date_ended") >= F.col("date_started")))
    seconds = run_duration(F.col("date_started"), F.col("date_ended"))
    days = runs.groupBy("project_name", F.col("title").alias("job_name"), F.to_date("date_started").alias("day")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double(seconds, F.lit(SKETCH_K)).alias("sketch"))
    # The day counts as recent for the checks of the next six days and as earlier for the 28 after them.
    checks = days.select(*JOB, "n", "sketch", "day", F.explode(F.sequence(
        F.greatest("day", F.lit(first)), F.least(F.date_add("day", RECENT_DAYS + EARLIER_DAYS - 1), F.lit(last)))).alias("check_day"))
    recent = F.datediff("check_day", "day") < RECENT_DAYS
    merged = checks.groupBy("check_day", *JOB, recent.alias("recent")).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_K)).alias("sketch"))
    window = merged.select("check_day", *JOB, "recent", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
    values = ["n", *QUANTILES]
    both = window.groupBy("check_day", *JOB).agg(*[
        F.max(F.when(F.col("recent") == side, F.col(c))).alias(c + suffix)
        for side, suffix in ((True, ""), (False, "_before")) for c in values]).where("n > 0 and n_before > 0")
    return both.select("check_day", *JOB, F.col("n").alias("runs"), F.col("n_before").alias("runs_before"), "p50", "p95",
                       "p50_before", "p95_before", F.try_divide("p50", "p50_before").alias("slowdown"))


def missing_day_causes(history: DataFrame, records: DataFrame) -> DataFrame:
    """For every report day that a KPI misses, the jobs whose last run had failed or was unfinished when it was due.

    A job's last run is the one started latest within the 24 hours up to the due time; of several started then,
    a failed one counts first. Each run belongs to one due time, or to two if it started exactly at one, so runs
    are reduced to one row per job and due time before they meet the missing days. Without a job that explains a
    missing day, its row has nulls.
    """
    missing = missing_report_days(history).withColumn("due_day", F.date_add("report_day", 1))
    due = lambda day: day.cast("timestamp_ntz") + F.lit(DUE)
    started = F.to_date("date_started")
    on_time = F.col("date_started") == due(started)
    late = F.col("date_started") > due(started)
    windows = F.when(on_time, F.array(started, F.date_add(started, 1))).otherwise(F.array(F.when(late, F.date_add(started, 1)).otherwise(started)))
    runs = records.select("project_name", F.col("title").alias("job_name"), "status", "date_started", "date_ended",
                          F.explode(windows).alias("due_day"))
    problem = F.when(~F.col("status").isin("succeeded", "running"), 2) \
        .when(F.col("date_ended").isNull() | (F.col("date_ended") > due(F.col("due_day"))), 1).otherwise(0)
    latest = runs.groupBy("due_day", *JOB).agg(F.max(F.struct("date_started", problem.alias("problem"))).alias("last"))
    causes = latest.where("last.problem > 0")
    return missing.join(causes, "due_day", "left").select(
        "kpi", "report_day", *JOB, F.col("last.date_started").alias("last_start"),
        F.when(F.col("last.problem") == 2, "failed").when(F.col("last.problem") == 1, "unfinished").alias("problem"))
