"""Quality rules for documents: counts that a text must satisfy, and how much it reads like trusted text.

Everything is built-in Spark functions. The model compares two multinomials over hashed pairs of
word endings (the last two characters of a word and of the next one, with their signs and capitals):
that of trusted documents and that of the whole corpus. The trusted one is smoothed with the corpus,

    p(pair) = (1 - SMOOTHING) * share among trusted pairs + SMOOTHING * share in the corpus,

so a pair that no trusted document has gets the same ratio, SMOOTHING, whatever the corpus holds. The
model therefore keeps the trusted pairs alone, while its counts cover every document.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiguard.llm.bounds import broadcast_if_small

SMOOTHING = 0.2
ENDING = 2  # characters of a word that go into a pair
MAX_TRUSTED = 100_000  # trusted documents that the model learns from

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_SCORE = -0.2  # mean log-likelihood ratio of a pair

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SPACE = r"[ \t\n\x0B\f\r]"
_SYMBOL = "[#*$%&|<>]"


def _given(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The words of a text: longest stretches without space, tab, line feed, \\v, \\f or carriage return."""
    return F.array_remove(F.split(text, _SPACE + "+"), "")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a stretch of three words found more than once."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _given(placed, lambda p: F.filter(
            p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        # Each stretch adds the words up to the next one's start, three at most.
        added = _given(starts, lambda s: F.transform(
            s, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - x, F.lit(3)))))
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    def count(w: Column) -> Column:
        hashes = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                             lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return _given(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    return _given(words, count)


def text_counts(docs: DataFrame) -> DataFrame:
    """Columns ``row``, doc_id and the COUNTS of every document, and ``pairs``: its hashed pairs of word endings.

    A null text counts as empty. ``row`` tells repeated rows apart.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = texts.select("*", split_words(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"))
    lines = F.filter("lines", lambda x: ~x.rlike(f"^{_SPACE}*$"))
    return parts.select(
        "row", "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        _given(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        ending_pairs(F.col("words")).alias("pairs"),
    )


def ending_pairs(words: Column) -> Column:
    """Hashes of the endings of every two neighbouring words."""
    endings = F.transform(words, lambda w: F.right(w, F.lit(ENDING)))
    return _given(endings, lambda e: F.transform(
        F.slice(e, 1, F.greatest(F.size(e) - 1, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(e, i + 1))))


def fit_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Log-likelihood ratio (``pair``, ``ratio``) of every pair of word endings in trusted documents.

    ``trusted`` holds doc_id. The corpus counts cover all documents; the trusted ones at most
    MAX_TRUSTED documents, chosen by a hash of their id. Without trusted documents the model is empty.
    """
    chosen = trusted.select("doc_id").where(F.col("doc_id").isNotNull()).distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED).withColumn("mark", F.lit(1))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    pairs = texts.select("mark", F.explode(ending_pairs(split_words(F.col("text")))).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count("*").alias("everywhere"), F.count("mark").alias("among_trusted")).checkpoint()
    total = counts.agg(F.sum("everywhere"), F.sum("among_trusted")).first()
    share = F.col("among_trusted") / F.col("everywhere") * F.lit((total[0] or 0) / (total[1] or 1))
    return counts.where("among_trusted > 0").select("pair", F.log(SMOOTHING + (1 - SMOOTHING) * share).alias("ratio"))


def judge_quality(docs: DataFrame, model: DataFrame) -> DataFrame:
    """One row per document: doc_id, its COUNTS, ``base_failed``, ``score`` and ``kept``.

    A document fails the base rules with fewer than MIN_WORDS words, or with more than
    MAX_REPEATED_PERCENT percent of its words in repeated stretches. The score is the mean ratio of its
    pairs (null without any pair, 0 for every document if the model is empty); a document that passes
    the base rules is kept from MIN_SCORE on. Repeated rows and null ids get a row each; other columns
    of docs are ignored.
    """
    learnt = model.select("pair", "ratio").checkpoint()
    unseen = F.lit(math.log(SMOOTHING) if learnt.take(1) else 0.0)
    keys = ["row", "doc_id", *COUNTS]
    pairs = text_counts(docs).select(*keys, F.explode_outer("pairs").alias("pair"))
    ratio = F.when(F.col("pair").isNotNull(), F.coalesce("ratio", unseen))
    # Each document's pairs lie in one task, so what is shuffled is one sum per document.
    scored = pairs.join(broadcast_if_small(learnt), "pair", "left").groupBy(*keys).agg(F.avg(ratio).alias("score"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.select(
        "doc_id", *COUNTS, failed.alias("base_failed"),
        (~failed & (F.coalesce("score", F.lit(0.0)) >= MIN_SCORE)).alias("kept"), "score",
    )
