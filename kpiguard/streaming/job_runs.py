"""Load execution records continuously into the job-runs table.

Records arrive in any order and may arrive twice. The stream keeps no state of
its own: each micro-batch drops repeats within itself and then anti-joins the
runs already stored for the same start days, so the table is the memory of
what was loaded. Replaying a batch after a failure therefore adds nothing
twice, and the checkpoint folder lets a restarted query resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiguard.operators.job_runs import flatten_runs
from kpiguard.plans.job_runs_load import PARTITION_COLUMN
from kpiguard.schemas import JOB_HISTORY
from kpiguard.sinks.tables import append_rows, table_exists


def merge_new_runs(batch: DataFrame, table_path: str) -> None:
    """Appends the batch's executions that the table does not hold yet, one row per execution id."""
    spark = batch.sparkSession
    # The batch is read twice below (its start days, then its rows), so it is
    # kept for the duration of this call only.
    runs = flatten_runs(batch).dropDuplicates(["id_execution"]) \
        .withColumn(PARTITION_COLUMN, F.to_date("date_init")).persist()
    try:
        new = runs
        if table_exists(spark, table_path):
            stored = spark.read.parquet(table_path).select(PARTITION_COLUMN, "id_execution")
            # Only the partitions of the batch's start days are read back.
            days = [r[0] for r in runs.select(PARTITION_COLUMN).distinct().collect()]
            known = stored.where(F.col(PARTITION_COLUMN).isin(days))
            new = runs.join(known, [PARTITION_COLUMN, "id_execution"], "left_anti")
        append_rows(new, table_path, PARTITION_COLUMN)
    finally:
        runs.unpersist()


def start_job_runs_stream(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                          files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Starts the streaming load from exported records (Parquet) under ``source_path``.

    ``source_path`` is a folder of files or a glob pattern matching files.
    """
    reader = spark.readStream.schema(JOB_HISTORY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_path)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path) \
        .foreachBatch(lambda batch, batch_id: merge_new_runs(batch, table_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
