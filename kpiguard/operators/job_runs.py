"""Scheduler execution records: flattening, range filters, statistics and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiguard.functions.columns import day_in_range, run_duration
from kpiguard.schemas import JOB_RUNS_COLUMNS

FAILED_STATUSES = ["failed", "timedout", "failed-with-retry"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Exact repeated records (overlapping exports) count once."""
    return records.dropDuplicates()


def distinct_runs(records: DataFrame) -> DataFrame:
    """As ``distinct_records`` for readers that need no summary: its digest stands in for the long text."""
    return records.withColumn("summary", F.sha2("summary", 256)).dropDuplicates()


def started_in_range(records: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Records started on or after ``first`` 00:00 and before ``last`` + 1 day 00:00 (UTC)."""
    return records.where(day_in_range("date_started", first, last, is_timestamp=True))


def flatten_runs(records: DataFrame) -> DataFrame:
    """One flat job-run row per record, with the duration in fractional seconds.

    The duration is negative when the end precedes the start and null without an end.
    """
    return records.select(
        "project_name",
        "status",
        F.col("title").alias("job_name"),
        F.col("date_started").alias("date_init"),
        F.col("date_ended").alias("date_end"),
        "summary",
        F.col("execution.id").alias("id_execution"),
        F.col("execution.permalink").alias("permalink"),
        run_duration(F.col("date_started"), F.col("date_ended")).alias("time_execution"),
    )


def latest_runs(records: DataFrame, n: int = 10_000, salt_buckets: int = 64) -> DataFrame:
    """The newest ``n`` records per project (by start time, then execution id, descending).

    A project may hold a large share of all records, so the top ``n`` is taken
    in two steps: first within (project, bucket of the execution id), which
    splits a large project over many tasks, then over the at most
    ``salt_buckets * n`` survivors of each project. The result is exact.
    """
    order = [F.col("date_started").desc(), F.col("execution.id").desc()]
    bucket = F.pmod(F.xxhash64(F.col("execution.id")), F.lit(salt_buckets))
    first_pass = records.withColumn("_bucket", bucket) \
        .withColumn("_rn", F.row_number().over(Window.partitionBy("project_name", "_bucket").orderBy(*order))) \
        .where(F.col("_rn") <= n)
    final = first_pass.withColumn("_rank", F.row_number().over(Window.partitionBy("project_name").orderBy(*order)))
    return final.where(F.col("_rank") <= n).drop("_bucket", "_rn", "_rank")


def run_stats(records: DataFrame) -> DataFrame:
    """Daily runs, failures and duration totals per project and job."""
    seconds = run_duration(F.col("date_started"), F.col("date_ended"))
    return records.groupBy(
        "project_name", F.col("title").alias("job_name"), F.to_date("date_started").alias("run_day")
    ).agg(
        F.count("*").alias("runs"),
        F.count(F.when(~F.col("status").isin("succeeded", "running"), 1)).alias("failed"),
        F.count("date_ended").alias("finished"),
        F.sum(seconds).alias("total_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def duration_percentiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of finished runs' durations per project and job.

    ``percentile_approx`` keeps a mergeable sketch, so a large group is
    summarised on the map side; its rank error is at most 1 / accuracy.
    """
    finished = records.where(F.col("date_ended").isNotNull()).select(
        "project_name", F.col("title").alias("job_name"),
        run_duration(F.col("date_started"), F.col("date_ended")).alias("seconds"))
    return finished.groupBy("project_name", "job_name").agg(
        F.count("*").alias("runs"),
        F.percentile_approx("seconds", [0.5, 0.95], accuracy).alias("_q"),
    ).select("project_name", "job_name", "runs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def failure_history(records: DataFrame, kpi: str = "JOB_FAILURES") -> DataFrame:
    """Daily failed-run counts per project as KPI history rows.

    A project-day with runs but no failure has value 0; a day without runs has no row.
    """
    daily = records.groupBy("project_name", F.to_date("date_started").alias("day")).agg(
        F.count(F.when(F.col("status").isin(FAILED_STATUSES), 1)).alias("value"))
    return daily.select(
        F.col("day").alias("dt_day"),
        F.lit(kpi).alias("kpi"),
        F.col("project_name").alias("variation"),
        F.col("value").cast("bigint").alias("value"),
        F.lit(False).alias("anomaly"),
        F.lit(None).cast("timestamp_ntz").alias("insert_time"),
        F.col("day").alias("report_day"),
    )


def concurrency(records: DataFrame) -> DataFrame:
    """Per day and project, and per day over all projects (null project), the most runs going on at once.

    A run occupies [date_started, date_ended) and is cut at midnight; runs
    without an end after their start occupy nothing, and runs without a project
    count only towards the total. Starts and ends are summed
    per instant first, and the running total is taken minute by minute with
    each minute's opening count, so a crowded day is split over many tasks.
    """
    day = ["project_name", "run_day"]
    runs = records.where(F.col("date_ended") > F.col("date_started"))
    last = F.to_date(F.col("date_ended") - F.expr("INTERVAL '0.000001' SECOND"))
    pieces = runs.select("project_name", "date_started", "date_ended",
                         F.explode(F.sequence(F.to_date("date_started"), last)).alias("run_day"))
    midnight = F.col("run_day").cast("timestamp_ntz")
    day_end = F.date_add("run_day", 1).cast("timestamp_ntz")
    # An end at or after the next midnight closes nothing within the day.
    steps = pieces.select("*", F.explode(F.array(
        F.struct(F.greatest("date_started", midnight).alias("at"), F.lit(1).alias("step"), F.lit(1).alias("begun")),
        F.struct(F.when(F.col("date_ended") < day_end, F.col("date_ended")).alias("at"), F.lit(-1).alias("step"),
                 F.lit(0).alias("begun")))).alias("_s")).select(*day, "_s.*").where(F.col("at").isNotNull())
    steps = steps.groupBy(*day, "at").agg(F.sum("step").alias("step"), F.sum("begun").alias("begun"))
    steps = steps.select(F.explode(F.array_distinct(F.array("project_name", F.lit(None).cast("string")))).alias("project_name"),
                         "run_day", "at", "step", "begun")
    steps = steps.groupBy(*day, "at").agg(F.sum("step").alias("step"), F.sum("begun").alias("begun")) \
        .withColumn("minute", F.date_trunc("minute", "at").cast("timestamp_ntz"))

    by_day = Window.partitionBy(*day).orderBy("minute")  # at most 1,440 rows
    minutes = steps.groupBy(*day, "minute").agg(F.sum("step").alias("_net"), F.min("at").alias("_first")).select(
        F.col("project_name").alias("_project"), F.col("run_day").alias("_day"), F.col("minute").alias("_minute"),
        F.coalesce(F.sum("_net").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_open"),
        F.lead("_first").over(by_day).alias("_following"))
    within = Window.partitionBy(*day, "minute").orderBy("at")
    counted = steps.join(minutes, F.col("project_name").eqNullSafe(F.col("_project"))
                         & (F.col("run_day") == F.col("_day")) & (F.col("minute") == F.col("_minute"))).select(
        *day, "at", "begun",
        (F.col("_open") + F.sum("step").over(within)).alias("going"),
        F.coalesce(F.lead("at").over(within), "_following", day_end).alias("until"))
    busy = F.when(F.col("going") > 0, F.timestamp_diff("MICROSECOND", F.col("at"), F.col("until"))).otherwise(0)
    return counted.groupBy(*day).agg(
        F.sum("begun").alias("runs"),
        F.min(F.struct((-F.col("going")).alias("n"), "at")).alias("_peak"),
        (F.sum(busy) / F.lit(1_000_000.0)).alias("busy_seconds"),
    ).select(*day, "runs", (-F.col("_peak.n")).alias("peak"), F.col("_peak.at").alias("peak_start"), "busy_seconds")


# Marker of a null field in bulk-load text.
NULL_MARKER = "\\N"


def bulk_load_lines(runs: DataFrame, strip_backslashes: bool = False) -> DataFrame:
    """Job runs as tab-separated lines for a bulk database load.

    Timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``, numbers in plain decimal
    (durations with three decimals), a null as ``\\N``. In text fields every
    backslash is removed first when ``strip_backslashes`` is set; then each
    newline becomes the two characters ``\\n``.
    """
    def text(c: str):
        v = F.col(c)
        if strip_backslashes:
            v = F.replace(v, F.lit("\\"), F.lit(""))
        return F.replace(v, F.lit("\n"), F.lit("\\n"))

    def stamp(c: str):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSS")

    fields = {
        "project_name": text("project_name"),
        "status": text("status"),
        "job_name": text("job_name"),
        "date_init": stamp("date_init"),
        "date_end": stamp("date_end"),
        "summary": text("summary"),
        "id_execution": F.col("id_execution").cast("string"),
        "permalink": text("permalink"),
        "time_execution": F.when(F.col("time_execution").isNotNull(),
                                 F.format_string("%.3f", F.col("time_execution"))),
    }
    parts = [F.coalesce(fields[c], F.lit(NULL_MARKER)) for c in JOB_RUNS_COLUMNS]
    return runs.select(F.concat_ws("\t", *parts).alias("line"))
