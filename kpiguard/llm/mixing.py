"""Mix document sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST_SOURCES = 10_000
SALTS = 64


def source_sizes(docs: DataFrame) -> DataFrame:
    """UTF-8 bytes of text per source; a null source is a source of its own."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return docs.groupBy("source").agg(F.sum(size).cast("double").alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """Target weight size**exponent per source: 1 keeps the proportions, 0 makes all sources equal."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def mix_sources(docs: DataFrame, sizes: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat documents so that sources reach their target weights, in a global random order.

    Every document is repeated a Poisson number of times whose mean is its source's
    target share of the text over its present share, times epochs. The count comes
    from inverting the Poisson distribution at a uniform number hashed from seed,
    doc_id and text, so a rerun gives the same rows and equal rows have equal counts.
    Sources that weights does not name, or names with null or no weight, have mean 0.
    All columns of docs are kept; the result has no other columns. Null texts count
    as empty. The rows lie in hash order of document and copy, across and inside
    partitions.
    """
    names = docs.columns
    rates = _poisson_tables(sizes, weights, epochs).checkpoint()
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform = (F.shiftrightunsigned(draw, 11) + 0.5) / float(2**53)
    rows = docs.select(F.struct(*names).alias("doc"), F.col("source").alias("_source"), draw.alias("_draw"), uniform.alias("_u"))
    known = rates.select(F.col("source").alias("_name"), "steps")
    if rates.count() <= MOST_BROADCAST_SOURCES:
        rows = rows.join(F.broadcast(known), F.col("_source").eqNullSafe(F.col("_name")))
    else:  # a large source is spread over all salts
        known = known.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        rows = rows.withColumn("_salt", F.pmod("_draw", F.lit(SALTS)).cast("int")).join(
            known.withColumnRenamed("_salt", "_s"), F.col("_source").eqNullSafe(F.col("_name")) & (F.col("_salt") == F.col("_s"))
        )
    copies = F.size(F.filter("steps", lambda p: p < F.col("_u")))
    return (
        rows.withColumn("_copies", copies).where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), "_draw", "_copy"))
        .select("doc", "_order")
        .repartition("_order")
        .sortWithinPartitions("_order")
        .select("doc.*")
    )


def _poisson_tables(sizes: DataFrame, weights: DataFrame, epochs: float) -> DataFrame:
    """Per source the cumulative Poisson probabilities of 0, 1, 2, ... copies."""
    weights = weights.groupBy(F.col("source").alias("_name")).agg(F.sum("weight").alias("weight")).where("weight > 0")
    both = sizes.join(weights, F.col("source").eqNullSafe(F.col("_name"))).select("source", "size", "weight")
    totals = both.agg(F.sum("weight"), F.sum("size")).first()
    if not totals[0]:
        return both.select("source", F.array().cast("array<double>").alias("steps"))
    every = sizes.agg(F.sum("size")).first()[0]
    mean = F.col("weight") / totals[0] * every / F.col("size") * epochs

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"source": b["source"], "steps": [poisson_steps(m) for m in b["mean"]]})

    return both.select("source", mean.alias("mean")).mapInPandas(steps, "source string, steps array<double>")


def poisson_steps(mean: float) -> np.ndarray:
    """P(count <= k) for k = 0, 1, ... until what is left cannot be drawn; summed from logarithms, so large means work."""
    k = np.arange(int(mean + 12 * mean**0.5) + 25)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    return np.cumsum(np.exp(k * np.log(mean) - mean - log_factorial))
