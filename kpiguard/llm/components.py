"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiguard.llm.memory import tidy_batches

BLOCK_EDGES = 1 << 19  # edges that one call joins in memory


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """node and component (the smallest node reachable) for every node of edges (a, b), whole numbers.

    Every task first reduces its edges, block by block, to one star per component of the
    block. If the stars fit into one block, the same step joins them all. Otherwise
    large-star and small-star steps alternate until the edges form one star per
    component. Neighbourhoods are only ever reduced to their minimum, never gathered,
    so a node may have any number of neighbours. Self-links and repeated rows are
    allowed; rows with a null are ignored.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna()
    reduce = tidy_batches(_block_stars(block_edges))
    edges = edges.coalesce(edges.sparkSession.sparkContext.defaultParallelism).mapInArrow(reduce, "a long, b long").checkpoint()
    if edges.count() <= block_edges:
        return F.broadcast(edges.coalesce(1).mapInArrow(reduce, "a long, b long").checkpoint().toDF("node", "component"))
    nodes = edges.select(F.col("a").alias("node")).distinct()
    stars = edges.where("a != b").distinct().checkpoint()
    before = None
    while before != (now := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())):
        before = now
        both = stars.union(stars.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        stars = (
            large.join(nearest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .where("a != b").distinct().checkpoint()
        )
    return nodes.join(stars.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the edges (a, b), ascending, and the smallest node that each can reach."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while len(x):
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while (further := root[root]).tobytes() != root.tobytes():
            root = further
        apart = root[x] != root[y]
        x, y = x[apart], y[apart]
    return nodes, nodes[root]


def _block_stars(block_edges: int) -> Callable:
    """Replace the edges of every block by (node, smallest node that it reaches within the block)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def stars() -> pa.RecordBatch:
            a, b = (np.concatenate([w[i].to_numpy() for w in waiting]) for i in (0, 1))
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in smallest_reachable(a, b)], ["a", "b"])

        for batch in batches:
            if waiting and sum(map(len, waiting)) + len(batch) > block_edges:
                yield stars()
            waiting.append(batch)
        if waiting:
            yield stars()

    return run
