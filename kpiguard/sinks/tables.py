"""Writers for day-partitioned Parquet tables.

``replace_days`` gives a table the semantics of "delete the rows of these days,
insert the new ones" with Spark's own commit protocol:

1. The new content of every requested day is staged with ``checkpoint()`` in
   the shared checkpoint folder. Staging cuts the lineage to the table being
   replaced and evaluates every check first, so a failing check writes nothing.
2. One dynamic partition overwrite replaces exactly the days that have rows.
3. A requested day that ends up with no rows is overwritten with an empty
   frame, so its old rows disappear too.

A rerun after a stop repeats the same replacements and leaves the same table.
There is no multi-writer transaction: run one writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kpiguard.session import checkpoint_root


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet dataset can be read at ``path``."""
    return read_table(spark, path) is not None


def stored_days(spark: SparkSession, path: str, day_col: str, days: Iterable[dt.date]) -> set[dt.date]:
    """The given days that have a partition in the table at ``path`` (one pruned listing)."""
    wanted = sorted(set(days))
    stored = read_table(spark, path)
    if stored is None or not wanted:
        return set()
    return {r[0] for r in stored.where(F.col(day_col).isin(wanted)).select(day_col).distinct().collect()}


def stage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder and cuts its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def day_range(first: dt.date, last: dt.date) -> list[dt.date]:
    if first > last:
        raise ValueError(f"empty range: {first} > {last}")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def replace_days(new_rows: DataFrame, path: str, day_col: str, days: Iterable[dt.date]) -> DataFrame:
    """Replaces the given day partitions of the table at ``path`` by ``new_rows``.

    ``new_rows`` must hold every row the requested days should keep (rows of
    other days are rejected). Returns the staged rows that were written.
    """
    spark = new_rows.sparkSession
    wanted = sorted(set(days))
    if not wanted:
        return new_rows.limit(0)
    staged = stage(new_rows.where(F.col(day_col).isin(wanted)))
    data_columns = [c for c in staged.columns if c != day_col]
    # Rebalance clusters rows by day but lets Spark split a day that holds a
    # large share of the rows over several tasks and files.
    (staged.select(*data_columns, day_col)
     .hint("rebalance", day_col)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col)
     .parquet(path))
    present = {r[0] for r in staged.select(day_col).distinct().collect()}
    empty_schema = StructType([f for f in staged.schema.fields if f.name != day_col])
    for day in sorted(stored_days(spark, path, day_col, [d for d in wanted if d not in present])):
        spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(f"{path}/{day_col}={day.isoformat()}")
    return staged


def append_rows(rows: DataFrame, path: str, keys: str | list[str]) -> None:
    """Appends rows to a table partitioned by the given columns without touching stored rows."""
    rows.write.mode("append").partitionBy(*([keys] if isinstance(keys, str) else keys)).parquet(path)


def export_csv(rows: DataFrame, folder: str) -> None:
    """Writes rows as CSV files with one header line, replacing an earlier export.

    Dates are written as yyyy-MM-dd and booleans as true/false.
    """
    (rows.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(folder))


def export_text(lines: DataFrame, folder: str) -> None:
    """Writes a single string column as text files, one line per row."""
    lines.write.mode("overwrite").text(folder)


# Rows per INSERT batch when appending to a relational table.
JDBC_BATCH_ROWS = 10_000


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_rows: int = JDBC_BATCH_ROWS) -> None:
    """Appends rows to a relational table in batches of ``batch_rows`` rows per INSERT round trip."""
    writer = rows.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_rows).mode("append")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
