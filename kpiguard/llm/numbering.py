"""Gapless numbers for the rows of a distributed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(frame: DataFrame, label: str, order: list[Column | str], buckets: int, into: str) -> DataFrame:
    """Number the rows of every label from 0 without gaps, in a repeatable pseudo-random order.

    Rows are dealt into hash buckets of the order columns and numbered inside their
    bucket; a running total over the small table of bucket sizes gives each bucket its
    first number. No task sees more than one bucket, so one label may hold all rows.
    """
    rows = frame.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        rows.groupBy(label, "_bucket").agg(F.count("*").alias("_n"))
        .select(label, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    )
    place = F.row_number().over(Window.partitionBy(label, "_bucket").orderBy(*order))
    return (
        rows.withColumn("_place", place)
        .join(firsts, [label, "_bucket"])
        .withColumn(into, (F.col("_first") + F.col("_place") - 1).cast("long"))
        .drop("_bucket", "_first", "_place")
    )
