"""Quality rules against a plain reading of them, and the score against held-out labels."""

from __future__ import annotations

import re

from kpiguard.llm.quality import fit_quality, judge_quality
from tests.helpers import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    starts: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(words) - 2):
        starts.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + k for found in starts.values() if len(found) > 1 for i in found for k in range(3)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, len(repeated)


# Texts made up for the test.
ODD = [None, "", " \n\t", "one", "one two", "a b c a b c a b", "x " * 70, "a\x0bb\x0cc\r\nd\n\n a\n a\na", "É ü 漢字 <b>|$",
       "\x00 \x1f \x85 \xa0  ", "word " * 200_000, " ".join(str(i) for i in range(60)), "same line\nsame line\nsame line "]


def test_counts_match_a_plain_reading(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "a b c"), (3, "one"), (3, "one")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, pair int, n_words string")
    trusted = spark.createDataFrame([(1,), (None,), (5,), (5,)], "doc_id long")
    got = judge_quality(docs, fit_quality(docs, trusted)).collect()
    assert sorted((str(r.doc_id), *(r[c] for c in COUNTS)) for r in got) == sorted((str(i), *plain_counts(t)) for i, t in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_without_trusted_documents_only_the_base_rules_decide(spark):
    docs = spark.createDataFrame([(1, ODD[11]), (2, "short")], "doc_id long, text string")
    nobody = spark.createDataFrame([], "doc_id long")
    assert {r.doc_id: r.kept for r in judge_quality(docs, fit_quality(docs, nobody)).collect()} == {1: True, 2: False}
    assert judge_quality(docs.limit(0), fit_quality(docs.limit(0), nobody)).count() == 0


def test_held_out_labels(spark):
    """Learnt from half of the labels, the verdicts agree with the other half."""
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality", "doc_id % 7 < 3 as learnt")
    verdicts = judge_quality(docs, fit_quality(docs, labels.where("learnt and quality = 1")))
    found = {(r.quality, r.kept): r.n for r in verdicts.where("not base_failed").join(labels.where("not learnt"), "doc_id")
             .groupBy("quality", "kept").agg({"*": "count"}).toDF("quality", "kept", "n").collect()}
    assert found[1, True] > 500 and found[0, False] > 50
    assert found.get((1, False), 0) <= 0.01 * found[1, True] and found.get((0, True), 0) <= 0.05 * found[0, False]
