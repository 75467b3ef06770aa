"""Exact top-k search by inner product over integer vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEADING = 16  # rotated dimensions whose partial sums are formed first
NO_SCORE = np.iinfo(np.int64).min


def quantised(vector: Column, scale: float) -> Column:
    """floor(scale * x) of every component as integers; null if the vector or any component is null or not finite.

    Beyond 64 bits a component becomes the nearest 64-bit integer.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, block_rows: int = 4096) -> DataFrame:
    """The k vectors with the highest inner product for every query, exact, ties to the smaller id.

    vectors has vec_id (unique) and ints (array<long>; rows with null or empty ints
    take no part); other columns are ignored. Queries are the rows where is_query
    holds; a query is never its own candidate. Returns query_id, rank (from 1),
    vec_id and score; a query with fewer than k candidates gets them all. Scores are exact;
    one beyond 64 bits becomes the nearest 64-bit integer.

    Candidates are dealt into blocks by descending length. The block of the longest
    vectors is searched first and gives every query a k-th best score. In the other
    blocks the scores of the leading SVD-rotated dimensions plus the Cauchy-Schwarz
    bound of the rest discard candidates that cannot reach it, and integer products
    decide about what is left. Queries are a stated set and travel in blocks too.
    """
    spark = vectors.sparkSession
    vectors = vectors.where(F.size("ints") > 0).select("vec_id", "ints", is_query.alias("is_query"))
    squares = F.aggregate("ints", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    vectors = vectors.withColumn("length", F.sqrt(squares))
    n, width = vectors.agg(F.count("*"), F.max(F.size("ints"))).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    blocks = -(-n // block_rows)
    cuts = vectors.agg(F.percentile_approx("length", [1 - i / blocks for i in range(1, blocks)] or [0.0], 10000)).first()[0]
    rotation = _rotation(vectors, width)

    # Equal lengths would fill one block, so rows at a cut are dealt over all blocks that share it.
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c > F.col("length"))) if blocks > 1 else F.lit(0)
    level = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c == F.col("length"))) if blocks > 1 else F.lit(0)
    candidates = _packed(
        vectors.withColumn("block", (above + F.pmod(F.xxhash64("vec_id"), level + 1)).cast("int")), "block", width
    )
    queries = vectors.where("is_query").withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n // 20 // 1024))).cast("int"))

    def search(frame: DataFrame, low: int, high: int) -> DataFrame:
        asked = _packed(frame, "group", width).withColumn("block", F.explode(F.sequence(F.lit(low), F.lit(high))))
        pairs = asked.join(candidates.withColumnsRenamed({"ids": "c_ids", "ints": "c_ints"}).drop("floors"), "block")
        found = pairs.select("ids", "ints", "floors", "c_ids", "c_ints").mapInPandas(
            lambda it: _search(it, k, width, rotation), "query_id long, vec_id long, score long"
        )
        return found

    first = search(queries.withColumn("floor", F.lit(None).cast("long")), 0, 0).checkpoint()
    if blocks == 1:
        return _best(first, k)
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    queries = queries.join(floors, queries.vec_id == floors.query_id, "left").drop("query_id")
    return _best(first.union(search(queries, 1, blocks - 1)), k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, from the width x width sum of outer products."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for b in batches:
            x = _matrix(b["ints"], width).astype(float)
            total += x.T @ x
        yield pd.DataFrame({"i": np.repeat(np.arange(width), width), "j": np.tile(np.arange(width), width), "x": total.ravel()})

    sums = vectors.select("ints").mapInPandas(products, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    gram = np.zeros((width, width))
    gram[sums["i"], sums["j"]] = sums["x"]
    return np.linalg.eigh(gram)[1][:, ::-1].copy()


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Rows as one matrix; shorter vectors are filled up with zeros."""
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _narrow(ints: np.ndarray) -> np.ndarray:
    """The same numbers in four bytes each, if all of them fit."""
    return ints.astype(np.int32) if (ints == ints.astype(np.int32)).all() else ints


def _wide(packed: bytes, rows: int, width: int) -> np.ndarray:
    """The int64 matrix behind the bytes of a _narrow one."""
    kind = np.int32 if len(packed) == 4 * rows * width else np.int64
    return np.frombuffer(packed, kind).reshape(rows, width).astype(np.int64)


def _exact(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products row by row in unbounded integers, cut to what 64 bits hold."""
    most = np.iinfo(np.int64).max
    return np.array([max(-most, min(most, sum(map(int.__mul__, a, b)))) for a, b in zip(q.tolist(), c.tolist(), strict=True)], np.int64)


def _packed(vectors: DataFrame, block: str, width: int) -> DataFrame:
    """One row per block: ids, components and score floors (null: none yet) as little-endian binary."""
    has_floor = "floor" in vectors.columns
    frame = vectors.select(F.col(block).alias("at"), "vec_id", "ints", (F.col("floor") if has_floor else F.lit(None)).cast("double").alias("floor"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "at": rows["at"].iloc[:1].to_numpy(),
            "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
            "ints": [_narrow(_matrix(rows["ints"], width)).tobytes()],
            "floors": [rows["floor"].fillna(-np.inf).to_numpy(float).tobytes()],
        })

    packed = frame.groupBy("at").applyInPandas(pack, "at int, ids binary, ints binary, floors binary")
    return packed.withColumnRenamed("at", block)


def _search(batches: Iterator[pd.DataFrame], k: int, width: int, rotation: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            q_ids, c_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.c_ids, np.int64)
            q_ints, c_ints = _wide(row.ints, len(q_ids), width), _wide(row.c_ints, len(c_ids), width)
            q, c = q_ints.astype(float), c_ints.astype(float)
            q_length, c_length = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
            floors = np.frombuffer(row.floors)
            q_turned, c_turned = q @ rotation, c @ rotation
            rest_q = np.linalg.norm(q_turned[:, LEADING:], axis=1)
            rest_c = np.linalg.norm(c_turned[:, LEADING:], axis=1)
            found = []
            for at in range(0, len(q), 256):
                part = slice(at, at + 256)
                bound = q_turned[part, :LEADING] @ c_turned[:, :LEADING].T + np.outer(rest_q[part], rest_c)
                product = np.outer(q_length[part], c_length)
                bound += 1e-6 + 1e-9 * product  # rounding must not lose a candidate
                alive = (bound >= floors[part, None]) & (q_ids[part, None] != c_ids)
                use = np.flatnonzero(alive.any(axis=0))
                alive, large = alive[:, use], product[:, use] >= 2**53
                scores = np.where(large, 0, q[part] @ c[use].T).astype(np.int64)  # smaller sums of integers are exact in doubles
                if large.any():
                    x, y = np.nonzero(large & alive)
                    scores[x, y] = _exact(q_ints[part][x], c_ints[use][y])
                scores[~alive] = NO_SCORE
                for i, s in enumerate(scores):
                    near = np.flatnonzero(s >= np.partition(s, -k)[-k]) if len(s) > k else np.arange(len(s))
                    near = near[s[near] != NO_SCORE]
                    near = near[np.lexsort((c_ids[use][near], -s[near]))][:k]
                    found.append((np.full(len(near), q_ids[at + i]), c_ids[use][near], s[near]))
            if found:
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)), strict=True)))
