"""Load scheduler execution records into the job-runs table.

The table is Parquet partitioned by ``start_day`` (the date of ``date_init``).
Loading a range replaces exactly the start days of that range, so a run that
started in the range is replaced on a rerun, one that started before it is
left alone, and an empty input clears the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiguard.operators.job_runs import distinct_records, flatten_runs, started_in_range
from kpiguard.schemas import JOB_RUNS_COLUMNS
from kpiguard.sinks.tables import append_jdbc, append_rows, day_range, replace_days

PARTITION_COLUMN = "start_day"


def yesterday() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)


def job_runs_in_range(records: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Flat job runs of the records started in [first, last]; exact repeats load once."""
    return flatten_runs(distinct_records(started_in_range(records, first, last)))


def load_job_runs(records: DataFrame, table_path: str, first: dt.date | None = None,
                  last: dt.date | None = None) -> DataFrame:
    """Loads the records started within [first, last] (default yesterday) into the table.

    Returns the runs written for the range.
    """
    first = first or yesterday()
    last = last or first
    runs = job_runs_in_range(records, first, last).withColumn(PARTITION_COLUMN, F.to_date("date_init"))
    written = replace_days(runs, table_path, PARTITION_COLUMN, day_range(first, last))
    return written.select(*JOB_RUNS_COLUMNS)


def append_job_runs(runs: DataFrame, table_path: str | None = None, jdbc_url: str | None = None,
                    jdbc_table: str = "job_runs", properties: dict[str, str] | None = None) -> None:
    """Appends flat job runs to the Parquet table (partitioned by start day) or to a relational table.

    Unlike ``load_job_runs`` nothing is replaced; use it for a table that only
    ever receives new executions.
    """
    flat = runs.select(*JOB_RUNS_COLUMNS)
    if table_path is not None:
        append_rows(flat.withColumn(PARTITION_COLUMN, F.to_date("date_init")), table_path, PARTITION_COLUMN)
    if jdbc_url is not None:
        append_jdbc(flat, jdbc_url, jdbc_table, properties)
