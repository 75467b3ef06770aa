"""Exports and audit outputs that write files and return what they read back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from kpiguard.operators.history import best_rows, history_problems, history_window_scan
from kpiguard.operators.job_runs import bulk_load_lines
from kpiguard.plans.populate import OUTPUT_COLUMNS
from kpiguard.sinks.tables import export_csv, export_text

WINDOW_EXPORT_SCHEMA = StructType([
    StructField("dt_day", DateType()),
    StructField("report_day", DateType()),
    StructField("kpi", StringType()),
    StructField("kpi_variation", StringType()),
    StructField("variation", StringType()),
    StructField("value", LongType()),
    StructField("anomaly", BooleanType()),
])


def export_history_window(history: DataFrame, check_day: dt.date, folder: str,
                          selected: Iterable[str] | None = None) -> DataFrame:
    """Writes the detector's 29-day input window as CSV with a header and reads it back.

    Columns: dt_day, report_day, kpi, kpi_variation, variation, value, anomaly
    (false where dt_day is the check day). Repeated rows are kept. An earlier
    export in the folder is replaced. The rows are returned in order of
    dt_day, report_day, kpi, variation.
    """
    window = history_window_scan(history, check_day, selected)
    rows = window.select([f.name for f in WINDOW_EXPORT_SCHEMA.fields])
    export_csv(rows.orderBy("dt_day", "report_day", "kpi", "variation"), folder)
    back = history.sparkSession.read.schema(WINDOW_EXPORT_SCHEMA).option("header", True) \
        .option("multiLine", True).option("dateFormat", "yyyy-MM-dd").csv(folder)
    return back.orderBy("dt_day", "report_day", "kpi", "variation")


def export_job_runs_text(runs: DataFrame, folder: str, strip_backslashes: bool = False) -> DataFrame:
    """Writes job runs as tab-separated bulk-load lines to text files and reads the lines back."""
    export_text(bulk_load_lines(runs, strip_backslashes), folder)
    return runs.sparkSession.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")


def quarantine_history_problems(history: DataFrame, path: str) -> DataFrame:
    """Writes the history audit's problem rows to a quarantine table and reads them back."""
    problems = history_problems(history)
    problems.write.mode("overwrite").partitionBy("problem").parquet(path)
    # The schema is given, so a clean history reads back as an empty table.
    return history.sparkSession.read.schema(problems.schema).parquet(path).select(problems.columns)


def repair_history(history: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Writes the history with one row per series and day, and the rows it leaves out to a quarantine table.

    Both folders must be new. Returns the repaired history, read back, with
    the number of rows removed per key.
    """
    kept, removed = best_rows(history)
    removed.write.parquet(quarantine_path)
    kept.write.parquet(path)
    return history.sparkSession.read.schema(kept.schema).parquet(path).select(*OUTPUT_COLUMNS, "insert_time", "n_removed")
