"""The trie of conversations that begin with the same turns.

Every turn is replaced by a digest of its role and text, so a conversation is a short string of
digests. The conversations are sorted by these strings over all tasks; a task cuts its sorted part into
shards of bounded size and builds a ternary search tree for each, inserting medians first.

A node that is not a prefix of its shard's first or last conversation lies in this shard alone, and is
complete. The others (a shard's border) are merged by the digest of their path. Two neighbouring shards
share exactly the common beginning of the last conversation of one and the first of the other; what both
of them counted there once too often is taken off again (see ``overlap``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiguard.llm.bounds import broadcast_if_small

DIGEST = 16  # bytes of a turn's digest
SHARD_TURNS = 200_000

WORD = r"[^ \t\n\x0B\f\r]+"

# path and parent_path are set where a node, or its parent, lies on the border of its shard.
# A task also sends one row with its number and its first and last conversation.
PARTS = (
    "path binary, parent_path binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, "
    "task bigint, first binary, last binary, last_words array<bigint>"
)
ARROW = pa.schema([
    *((name, pa.binary()) for name in ("path", "parent_path")),
    *((name, pa.int64()) for name in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
    ("ends", pa.string()), ("task", pa.int64()), ("first", pa.binary()), ("last", pa.binary()), ("last_words", pa.list_(pa.int64())),
])
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]

Conversation = tuple[int, bytes, list[int]]  # conv_id, digests of its turns, words of each turn


class SearchTree:
    """Trie of one shard. The children of a node form a binary search tree over numbered turns."""

    def __init__(self) -> None:
        self.turn, self.lower, self.higher, self.child = [-1], [-1], [-1], [-1]
        self.parent, self.words = [-1], [0]

    def insert(self, turns: list[int], words: list[int]) -> list[int]:
        """Nodes from the root to the end of the given turns; missing ones are added."""
        at, path = 0, [0]
        for turn, n_words in zip(turns, words, strict=True):
            links, link, node = self.child, at, self.child[at]
            while node >= 0 and self.turn[node] != turn:
                links = self.lower if turn < self.turn[node] else self.higher
                link, node = node, links[node]
            if node < 0:
                node = links[link] = len(self.turn)
                for column, value in ((self.turn, turn), (self.lower, -1), (self.higher, -1), (self.child, -1),
                                      (self.parent, at), (self.words, n_words)):
                    column.append(value)
            at = node
            path.append(at)
        return path


def medians(n: int) -> Iterator[int]:
    """0 to n - 1 so that each part's middle comes before the rest of it."""
    parts = [(0, n)]
    while parts:
        low, high = parts.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(low, middle), (middle + 1, high)]


def paths(turns: bytes) -> Iterator[bytes]:
    """Digests of all beginnings of a conversation, from the empty one on."""
    h = hashlib.md5(usedforsecurity=False)
    yield h.digest()
    for i in range(0, len(turns), DIGEST):
        h.update(turns[i : i + DIGEST])
        yield h.digest()


def shard_nodes(shard: list[Conversation]) -> Iterator[dict]:
    """All nodes of a shard, whose conversations come sorted by their turns and conv_id."""
    digests = sorted({turns[i : i + DIGEST] for _, turns, _ in shard for i in range(0, len(turns), DIGEST)})
    numbers = {digest: i for i, digest in enumerate(digests)}
    equal = [list(g) for _, g in groupby(shard, key=lambda c: c[1])]
    tree = SearchTree()
    ends: dict[int, list[int]] = {}
    border: dict[int, bytes] = {}
    for i in medians(len(equal)):
        _, turns, words = equal[i][0]
        path = tree.insert([numbers[turns[k : k + DIGEST]] for k in range(0, len(turns), DIGEST)], words)
        ends[path[-1]] = [conv for conv, _, _ in equal[i]]
        if i in (0, len(equal) - 1):
            border.update(zip(path, paths(turns), strict=True))
    size = len(tree.turn)
    smallest = [min(ends[n]) if n in ends else None for n in range(size)]
    members = [len(ends.get(n, ())) for n in range(size)]
    children, leaves, saved, depth = [0] * size, [0] * size, [0] * size, [0] * size
    for n in range(1, size):
        depth[n] = depth[tree.parent[n]] + 1
    for n in range(size - 1, -1, -1):  # children come after their parents
        leaves[n] = leaves[n] or 1
        saved[n] += (members[n] - 1) * tree.words[n]
        if (up := tree.parent[n]) >= 0:
            children[up] += 1
            members[up] += members[n]
            leaves[up] += leaves[n]
            saved[up] += saved[n]
            smallest[up] = smallest[n] if smallest[up] is None else min(smallest[up], smallest[n])
    for n in range(size):
        up = tree.parent[n]
        yield {
            "path": border.get(n), "parent_path": border.get(up), "depth": depth[n], "conv_id": smallest[n],
            "parent_conv_id": None if up < 0 or up in border else smallest[up], "n_convs": members[n],
            "n_children": children[n], "n_leaves": leaves[n], "saved_tokens": saved[n],
            "ends": ",".join(map(str, ends[n])) if n in ends else None,
        }


def overlap(last: bytes, words: list[int], first: bytes) -> Iterator[dict]:
    """What two neighbouring shards counted twice, for every node that both have.

    last is the last conversation of one, first the first one of the next. A shared node's savings miss
    one copy of its last turn; a shared child was counted by both; and the last conversation, if the
    next shard has it or a longer one, ended in a leaf that either is no leaf or counts there again.
    """
    common = 0
    while common < min(len(last), len(first)) and last[common : common + DIGEST] == first[common : common + DIGEST]:
        common += DIGEST
    shared = common // DIGEST
    leaf = int(common == len(last))
    missing = sum(words[:shared])
    for depth, path in zip(range(shared + 1), paths(last[:common]), strict=True):
        missing -= words[depth - 2] if depth > 1 else 0
        yield {"path": path, "n_convs": 0, "n_children": -int(depth < shared), "n_leaves": -leaf, "saved_tokens": missing}


def task_nodes(conversations: Iterator[Conversation], task: int, shard_turns: int) -> Iterator[dict]:
    """Nodes of all shards of a task, what they overlap, and the task's first and last conversation."""
    shard: list[Conversation] = []
    first, last, size = None, None, 0
    for conversation in chain(conversations, [None]):
        if shard and (conversation is None or size >= shard_turns):
            yield from shard_nodes(shard)
            if last:
                yield from overlap(last[1], last[2], shard[0][1])
            first, last = first or shard[0], shard[-1]
            shard, size = [], 0
        if conversation:
            shard.append(conversation)
            size += 1 + len(conversation[2])
    if first and last:
        yield {"task": task, "first": first[1], "last": last[1], "last_words": last[2]}


def in_batches(rows: Iterable[dict], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Rows of PARTS as Arrow batches; missing fields are null."""
    rows = iter(rows)
    while batch := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(batch, ARROW)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation, conv_id and ``turns`` (role, text), from one row per turn.

    Turns are ordered by ``turn``, null first; ties by role and text. Null roles and texts become empty.
    """
    empty = F.lit("")
    ordered = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _digest(turn: Column) -> Column:
    """Hexadecimal digest of a turn; the role's length keeps role and text apart."""
    role = F.coalesce(turn["role"], F.lit(""))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce(turn["text"], F.lit(""))).cast("binary"))


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    conversations holds conv_id (an integer) and ``turns``, an array of (role, text). A beginning's
    members are the conversations that start with it. Columns: conv_id (its smallest member), depth
    (turns), parent_conv_id (of the beginning one turn shorter, null for the root), n_convs (members),
    n_children, n_leaves (childless nodes in its subtree), saved_tokens (words that need not be stored
    again, over its subtree) and ends (conv_ids of the members that end here, ascending, joined by commas).

    Null arrays count as empty, null roles and texts as empty text. Rows with a null conv_id are left out;
    repeated rows are members of their own. Without conversations there is no node. Other columns are ignored.
    A task holds about shard_turns turns in memory at a time.
    """
    def task_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(task_nodes(rows_of(batches), TaskContext.get().partitionId(), shard_turns))

    def overlap_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(chain.from_iterable(overlap(*row) for row in rows_of(batches)))

    partitions = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    keys = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, _digest), "")).alias("turns"),
        F.transform(turns, lambda t: F.coalesce(F.regexp_count(t["text"], F.lit(WORD)), F.lit(0)).cast("long")).alias("words"))
    # The conv_id in the order lets many equal conversations spread over several tasks.
    ordered = keys.repartitionByRange(partitions, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    parts = ordered.mapInArrow(task_parts, PARTS).checkpoint()

    # One row per task.
    following = F.lead("first").over(Window.orderBy("task"))
    pairs = parts.where("task is not null").select("last", "last_words", following.alias("next")).where("next is not null")
    twice = pairs.mapInArrow(overlap_parts, PARTS)
    piece = F.when(F.col("ends").isNotNull(), F.struct(F.substring_index("ends", ",", 1).cast("long").alias("start"), "ends"))
    border = parts.where("path is not null").unionByName(twice).groupBy("path").agg(
        F.max("parent_path").alias("parent_path"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in SUMS], F.sort_array(F.collect_list(piece)).alias("pieces"),
    ).withColumn("ends", F.array_join(F.col("pieces.ends"), ",")).drop("pieces").checkpoint()
    inner = parts.where("depth is not null and path is null")
    parents = border.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("merged_parent"))
    nodes = inner.unionByName(border, allowMissingColumns=True).join(broadcast_if_small(parents), "parent_path", "left")
    return nodes.select("conv_id", "depth", F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"), *SUMS,
                        F.coalesce("ends", F.lit("")).alias("ends"))
