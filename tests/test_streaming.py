"""Streaming jobs: late files, restarts from the checkpoint and repeated records."""

from __future__ import annotations

import datetime as dt
from kpiguard.streaming.job_runs import start_job_runs_stream
from tests.helpers import data_dir

EVENTS = ("event_date timestamp_ntz, event_type string, event_name string, object_type string, device string, "
          "amount_events bigint")


def event(day, hour, event_type, name, object_type, amount):
    return (dt.datetime(2025, 4, day, hour), event_type, name, object_type, "web", amount)


def tasks_per_stage(spark, query):
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    return {tracker.getStageInfo(s).numTasks for s in stages}


def test_job_runs_stream_stores_each_execution_once(spark, tmp_path):
    source, table, ckpt = tmp_path / "records", str(tmp_path / "runs"), str(tmp_path / "ckpt")
    records = spark.read.parquet(f"{data_dir('sf0.01')}/job_history.parquet")
    half = records.where("date_started < TIMESTAMP_NTZ'2025-03-01 00:00:00'")
    half.write.parquet(str(source / "a"))
    records.write.parquet(str(source / "b"))
    start_job_runs_stream(spark, str(source) + "/*/*.parquet", table, ckpt).awaitTermination()
    records.write.parquet(str(source / "c"))
    start_job_runs_stream(spark, str(source) + "/*/*.parquet", table, ckpt).awaitTermination()
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("id_execution").distinct().count()
    assert stored.count() == records.select("execution.id").distinct().count()
