"""Shards of equal row counts that keep linked documents together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiguard.llm.numbering import numbered

BUCKET_ROWS = 20_000


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int = 8, rounds: int = 5) -> DataFrame:
    """Assign every node to a shard by balanced label propagation.

    nodes has node (unique, not null); links has node and hub: nodes that share a hub
    are linked, and a node may have several hubs. Rows of links with a null are
    ignored. Returns node and shard (int from 0). Shard sizes differ by one at most.

    Nodes start in equal shards. In each round hubs count their members per shard and
    every linked node asks to move to the shard where most of its neighbours are; a
    shard that one hub fills already attracts no more of that hub. Moves are granted
    under quotas that leave all shard sizes as they are: nodes without links make room
    for those that arrive, and requests beyond that wait for the next round. A hub of
    any size is counted before it is joined back, so it never meets in one task.
    """
    total = nodes.count()
    buckets = total // BUCKET_ROWS + 1
    members = links.dropna(subset=["node", "hub"]).select("node", "hub").distinct()
    shared = members.groupBy("hub").count().where("count > 1").select("hub")
    members = members.join(shared, "hub").checkpoint()
    linked = members.select("node").distinct().withColumn("linked", F.lit(True))
    placed = numbered(nodes.select("node", F.lit(0).alias("all")), "all", ["node"], buckets, "place")
    placed = placed.select("node", F.pmod("place", F.lit(shards)).cast("int").alias("shard"))
    placed = placed.join(linked, "node", "left").withColumn("linked", F.coalesce("linked", F.lit(False))).checkpoint()
    full = max(1, int(0.95 * total / shards))
    for _ in range(rounds):
        wishes = _wishes(placed, members, shards, full)
        asked = placed.join(wishes, "node", "left").withColumn(
            "lane", F.when(F.col("linked"), F.col("shard") * shards + F.coalesce("wish", "shard")).otherwise(-1 - F.col("shard"))
        ).checkpoint()
        sizes = {r[0]: r[1] for r in asked.groupBy("lane").count().collect()}  # shards**2 + shards rows at most
        want = np.array([[sizes.get(i * shards + j, 0) * (i != j) for j in range(shards)] for i in range(shards)])
        free = np.array([sizes.get(-1 - i, 0) for i in range(shards)])
        moves, fillers = quotas(want, free)
        if not moves.any():
            break
        placed = _moved(asked, moves, fillers, shards, buckets).checkpoint()
    return placed.select("node", "shard")


def _wishes(placed: DataFrame, members: DataFrame, shards: int, full: int) -> DataFrame:
    """The shard that holds most neighbours of each linked node; ties go the same way for a whole hub."""
    counts = (
        members.join(placed.select("node", "shard"), "node")
        .groupBy("hub").agg(*[F.count(F.when(F.col("shard") == s, 1)).alias(f"n{s}") for s in range(shards)])
    )
    votes = members.join(counts, "hub").join(placed.select("node", "shard"), "node")
    heard = [F.when((F.col(f"n{s}") < full) | (F.col("shard") == s), F.col(f"n{s}")).otherwise(0) for s in range(shards)]
    sums = votes.groupBy("node").agg(F.min(F.xxhash64("hub")).alias("turn"), *[F.sum(h).alias(f"n{s}") for s, h in enumerate(heard)])
    ranked = F.greatest(*[F.struct(F.col(f"n{s}").alias("n"), F.pmod(F.col("turn") + s, F.lit(shards)).alias("t"), F.lit(s).alias("s")) for s in range(shards)])
    return sums.select("node", ranked["s"].alias("wish"))


def quotas(want: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many requested moves to grant, and how many free nodes move the other way, from shard i to shard j.

    Every shard loses as many nodes as it gains. A shard can gain linked nodes only as
    far as linked nodes leave it or its free nodes make room.
    """
    grant = want.copy()
    while (over := grant.sum(0) - grant.sum(1) - free).max() > 0:
        j = int(over.argmax())
        i = int(grant[:, j].argmax())
        grant[i, j] -= max(1, min(grant[i, j], over[j]) // 2)
    surplus = grant.sum(0) - grant.sum(1)
    fillers = np.zeros_like(grant)
    for i in np.flatnonzero(surplus > 0):
        for j in np.flatnonzero(surplus < 0):
            n = min(surplus[i], -surplus[j])
            fillers[i, j] += n
            surplus[i] -= n
            surplus[j] += n
    return grant, fillers


def _moved(asked: DataFrame, moves: np.ndarray, fillers: np.ndarray, shards: int, buckets: int) -> DataFrame:
    """Grant the first nodes of every lane their move; free nodes are cut into consecutive parts by target shard."""
    target = F.col("shard")
    for i in range(shards):
        ends = np.cumsum(fillers[i])
        for j in range(shards):
            if moves[i, j]:
                target = F.when((F.col("lane") == i * shards + j) & (F.col("place") < int(moves[i, j])), j).otherwise(target)
            if fillers[i, j]:
                inside = (F.col("place") >= int(ends[j] - fillers[i, j])) & (F.col("place") < int(ends[j]))
                target = F.when((F.col("lane") == -1 - i) & inside, j).otherwise(target)
    return numbered(asked, "lane", ["node"], buckets, "place").select("node", target.cast("int").alias("shard"), "linked")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents into shards of equal row counts, equal texts together where a shard can hold them.

    docs needs doc_id and text; other columns are ignored. Returns one row per input
    row: doc_id, size (UTF-8 bytes plus 1), text_crc32, shard and slot, the row's
    gapless number in its shard. Null texts have no bytes and count as equal; ids may
    repeat or be null.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    total = docs.count()
    buckets = total // BUCKET_ROWS + 1
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("hub"), F.lit(0).alias("all"),
    )
    rows = numbered(rows, "all", ["doc_id", "hub"], buckets, "node").drop("all").checkpoint()
    placed = balanced_shards(rows.select("node"), rows.select("node", "hub"), shards)
    return numbered(rows.join(placed, "node"), "shard", ["node"], buckets, "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )
