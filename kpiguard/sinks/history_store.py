"""The stored KPI history: a table whose (report day, KPI) slices are replaced run by run.

A run writes its rows to a few files of their own under ``rows``, and then one small file under
``slices`` that lists the slices it covers. Only that last file makes the run count, so a run that stops
early changes nothing, and its repetition gives the same history as one clean run. Readers take, for
every slice, the rows of the latest run that replaced it and of the runs that added to it since. The
number of files follows from the number of runs, not from days and KPIs.

Rows with a null day, variation or value are kept apart as rejected rows; they are replaced with their slice.
There is no multi-writer transaction: run one writer per history at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiguard.schemas import HISTORY_COLUMNS, KPI_HISTORY
from kpiguard.sinks.tables import read_table

SLICE = ["report_day", "kpi"]
_RUNS = "seq bigint, run string, replaces boolean, report_day date, kpi string"


def slices_of(spark: SparkSession, first: dt.date, last: dt.date, names: Iterable[str]) -> DataFrame:
    """Every (report_day, kpi) of an inclusive day range and a list of KPI names."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("report_day"))
    return days.select("report_day", F.explode(F.array(*map(F.lit, names))).alias("kpi"))


def store_run(rows: DataFrame, path: str, slices: DataFrame, replaces: bool = True) -> DataFrame:
    """Stores history rows as one run that replaces the given slices, or adds to them.

    A slice without rows is emptied. Whatever fails while the rows are computed leaves the history as it
    was. Returns the stored rows without the rejected ones, read back.
    """
    spark = rows.sparkSession
    run = uuid.uuid4().hex
    complete = F.col("dt_day").isNotNull() & F.col("variation").isNotNull() & F.col("value").isNotNull()
    (rows.select(*HISTORY_COLUMNS, F.lit(run).alias("run"), complete.alias("complete"))
     .hint("rebalance").sortWithinPartitions("complete", *SLICE)
     .write.mode("append").partitionBy("run", "complete").parquet(f"{path}/rows"))
    earlier = read_table(spark, f"{path}/slices")
    seq = 1 + ((earlier.agg(F.max("seq")).first()[0] or 0) if earlier is not None else 0)
    (slices.select(F.lit(seq).cast("long").alias("seq"), F.lit(run).alias("run"), F.lit(replaces).alias("replaces"), *SLICE)
     .coalesce(1).write.mode("append").parquet(f"{path}/slices"))
    return _rows(spark, path).where((F.col("run") == run) & F.col("complete")).select(*HISTORY_COLUMNS)


def create_history(rows: DataFrame, path: str) -> DataFrame:
    """Stores the rows of a whole history, for instance an exported one, as the first run of a new one."""
    return store_run(rows, path, rows.select(*SLICE).distinct())


def _rows(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in KPI_HISTORY.fields)
    return spark.read.schema(f"{schema}, run string, complete boolean").parquet(f"{path}/rows")


def _current(spark: SparkSession, path: str) -> DataFrame:
    runs = spark.read.schema(_RUNS).parquet(f"{path}/slices")
    replaced = F.max(F.when(F.col("replaces"), F.col("seq"))).over(Window.partitionBy(*SLICE))
    valid = runs.withColumn("replaced", replaced).where("replaced is null or seq >= replaced")
    return _rows(spark, path).join(valid, ["run", *SLICE], "left_semi")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the stored KPI history."""
    return _current(spark, path).where("complete").select(*HISTORY_COLUMNS)


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The rows that current runs computed but did not store in the history, because of a null."""
    return _current(spark, path).where("not complete").select(*HISTORY_COLUMNS)
