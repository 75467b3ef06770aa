"""Working names for the columns of documents, so that helper columns cannot clash with them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_plain_names(docs: DataFrame) -> DataFrame:
    """The same rows with all columns but doc_id and text named by their position."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(docs.columns)])
