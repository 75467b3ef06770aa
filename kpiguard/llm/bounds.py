"""Broadcasts behind a check of the table's size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000  # of a few numbers each


def broadcast_if_small(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has few enough rows; a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= max_rows else table
