"""Broadcast decisions backed by a size bound.

Two cases:

* A side whose row count is bounded by arithmetic on the job's parameters
  (the day axis: at most 29 rows per check day; a list of silenced series or
  candidate settings) is hinted for broadcast when that bound is small, and
  left to a shuffle join otherwise (``broadcast_if_bounded``).
* A side derived from data (professional-seller keys, bulk listings, lookup
  dimensions, per-KPI settings) carries no hint. Spark's join selection
  broadcasts it only when its size statistics are under
  ``spark.sql.autoBroadcastJoinThreshold``; with adaptive execution the
  decision is re-made on the measured size of the materialised shuffle, and a
  side over the limit is joined by sort-merge. This costs no extra job, unlike
  counting the side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold. A few million narrow rows stay well under the
# default broadcast size limits of an executor.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, row_bound: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast when a known upper bound on its rows is small enough."""
    return F.broadcast(df) if row_bound <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Spreads an input with fewer partitions than cores over all cores.

    Meant for inputs that are small on disk but costly per row (text parsing).
    An input that already has at least one partition per core is returned as
    it is, so a large table is never reshuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
