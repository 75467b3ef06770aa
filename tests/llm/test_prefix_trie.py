"""The conversation trie against listing every beginning, with shards small enough to cut everywhere."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from kpiguard.llm.prefix_trie import gather_turns, prefix_trie

TURNS = "array<struct<role: string, text: string>>"


def plain_nodes(conversations: list[tuple[int, list[tuple[str, str]]]]) -> list[tuple]:
    members, ends, kids = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                kids[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv)
    leaves, saved, rows = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in kids[p]) or 1
        saved[p] = (len(members[p]) - 1) * (len(p[-1][1].split()) if p else 0) + sum(saved[k] for k in kids[p])
        rows.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(kids[p]), leaves[p],
                     saved[p], ",".join(map(str, sorted(ends[p])))))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [1, 7, 200_000])
def test_nodes_match_listing_all_beginnings(spark, shard_turns):
    rng = random.Random(shard_turns)
    # Made-up turns; a third of the conversations are copies of one.
    turns = [("user", "a b"), ("user", "a"), ("assistant", ""), ("assistant", "one two three"), ("", "x")]
    rows = [(i, [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 9]))]) for i in range(300)]
    rows += [(i, [turns[0], turns[3], turns[3]]) for i in range(1000, 1150)] + [(7, [turns[4]]), (7, [turns[4]]), (-3, turns * 400)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], f"conv_id long, turns {TURNS}, depth int, ends string")
    assert sorted((tuple(r) for r in prefix_trie(frame, shard_turns).collect()), key=str) == plain_nodes(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, [("user", None), (None, "a")]), (None, [("user", "a")]), (3, [("user", "")])]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, f"conv_id int, turns {TURNS}")).collect()}
    assert got == {(1, 0, None, 3, 1, 1, 0, "1"), (2, 1, 1, 2, 1, 1, 0, "3"), (2, 2, 2, 1, 0, 1, 0, "2")}
    assert prefix_trie(spark.createDataFrame([], f"conv_id long, turns {TURNS}")).count() == 0


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "b", None), (1, 2, "user", "b"), (1, 2, "user", "b")]
    got = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [tuple(t) for t in got[0].turns] == [("", "a"), ("b", ""), ("user", "b"), ("user", "b"), ("user", "c")]
