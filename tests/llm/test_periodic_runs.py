"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

from kpiguard.llm.periodic_runs import collapse_runs


def plain_runs(w: list[str]) -> list[tuple[int, int, int]]:
    found = set()
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            length = i - start + q
            run = w[start:start + length]
            if length >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.add((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng: random.Random) -> list[str]:
    """Words of a small vocabulary with many repeated stretches, made up for the test."""
    words: list[str] = []
    while len(words) < rng.choice([0, 6, 40, 200]):
        part = [rng.choice("ab")[: 1] * rng.randint(1, 3) for _ in range(rng.randint(1, 24))]
        words += (part * 8)[: rng.randint(1, 7 * len(part))]
    return words


def test_runs_match_trying_everything(spark):
    rng = random.Random(5)
    texts = [" ".join(random_words(rng)) for _ in range(600)]
    texts += ["", " \n ", None, "a a a a a", "a a a a a a", "\ta\x0ba\fa\ra\na  a a ", "é É é É é É é É", "x y " * 300_000]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, texts[0], 1, "y"), (1, texts[1], 2, "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int, collapsed string").repartition(3)
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()), key=str)
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 2)]
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        expected.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert got == sorted(expected, key=str)
    assert sum(len(r[1]) for r in got) > 300


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
