"""Toxicity scores from class-conditional Kneser-Ney word models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiguard.llm.hashing import PUNCTUATION, mix, text_blocks, word_hashes
from kpiguard.llm.memory import tidy_batches

DISCOUNT = 2.0  # a word seen in one or two contexts says nothing about a class
EXPRESSION_WORDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratio of toxic to ordinary text per word, and the calibration of document features.

    words holds ascending hashes of the words that tell the classes apart, and ratios their
    ratios; the last ratio is the one of all other words.
    """

    words: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray

    def features(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Per document: highest length-normalised ratio of any expression, ratio of the whole text, log of its length."""
        n = np.diff(starts)
        found = np.zeros((len(n), 3))
        if len(words):
            sums = np.concatenate([[0.0], np.cumsum(self.ratios[_places(self.words, words)], dtype=float)])
            end = np.minimum(np.arange(len(words)) + EXPRESSION_WORDS, np.repeat(starts[1:], n))
            parts = (sums[end] - sums[:-1]) / EXPRESSION_WORDS
            full = n > 0
            found[full, 0] = np.maximum.reduceat(parts, starts[:-1][full])
            found[full, 1] = (sums[starts[1:]] - sums[starts[:-1]])[full] / n[full]
            found[full, 2] = np.log(n[full])
        return found

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of being toxic."""
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[1:] + self.weights[0], -30, 30)))


def _places(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each word among the known ones (ascending), len(known) for all others."""
    if not len(known):
        return np.zeros(len(words), np.int64)
    place = np.searchsorted(known, words)
    return np.where(known[np.minimum(place, len(known) - 1)] == words, place, len(known))


def fold(doc_id: Column | str) -> Column:
    """Fold 0 to 3 of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)).cast("int")


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out: int = 2, most_labelled: int = 200_000) -> ToxicityModel:
    """Learn toxicity from labelled documents outside the held-out fold.

    docs needs doc_id and text, labels doc_id and toxic (0 or 1; null is no label, of
    several labels the highest counts). At most most_labelled labels are used, picked
    by the hash of their id. Two folds give the class counts, the last one fits the
    calibration, so that it sees words as new documents bring them.

    A word counts as often as different words precede it, which keeps copied passages
    from making their words look typical of a class. What a class has not seen gets the
    share that discounting freed, dealt out by backoff counts that both classes share
    and that come from all documents. Words with no more than DISCOUNT contexts in either
    class therefore all have the same ratio, and only the others are gathered: their
    number depends on the labelled texts, not on the size of docs.
    """
    sample = (
        labels.where(F.col("toxic").isNotNull() & (fold("doc_id") != held_out)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").withColumn("fold", fold("doc_id"))
    calibrating = (held_out + 1) % 4
    contexts = known.where(F.col("fold") != calibrating).select("text", F.col("toxic").cast("int")).mapInArrow(tidy_batches(_contexts), "word long, before int, toxic int")
    counts = contexts.distinct().groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")).checkpoint()
    sums = counts.agg(*(F.coalesce(F.sum(n), F.lit(0)) for c in ("toxic", "ordinary") for n in (F.col(c), F.least(c, F.lit(DISCOUNT))))).first()
    telling = counts.where(F.greatest("toxic", "ordinary") > DISCOUNT).toArrow()
    words = telling["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words = words[order]

    spread = docs.sparkSession.sparkContext.broadcast(words)
    shared = docs.select("text").mapInArrow(tidy_batches(lambda it: _document_counts(it, spread.value)), "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    backoff = np.zeros(len(words) + 1)
    backoff[shared["place"].to_numpy()] = shared["n"].to_numpy()
    backoff /= max(1.0, backoff.sum())
    logs = []
    for name, total, low in (("toxic", *sums[:2]), ("ordinary", *sums[2:])):
        total = max(1.0, total)
        freed = (low + DISCOUNT) / (total + DISCOUNT)
        found = np.maximum(telling[name].to_numpy()[order] - DISCOUNT, 0) / total + freed * backoff[:-1]
        logs.append(np.log(np.r_[found, freed]))  # in the ratio of all other words their backoff cancels out
    model = ToxicityModel(words, (logs[0] - logs[1]).astype(np.float32), np.zeros(4))

    seen = known.where(F.col("fold") == calibrating).select("text", F.col("toxic").cast("int"))
    rows = seen.mapInArrow(tidy_batches(lambda it: _features(it, model)), "a double, b double, c double, toxic int").toPandas()
    return ToxicityModel(words, model.ratios, _logistic(rows[["a", "b", "c"]].to_numpy(float), rows["toxic"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of docs and score, the probability that the whole text is toxic (0 to 1).

    Null texts count as empty; empty texts get the score of a text without any sign.
    Without labels to calibrate with, every score is about 0. A column that is already
    named score is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast((model.words, model.ratios, model.weights))
    text = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = ToxicityModel(*shared.value)
        for batch in batches:
            found = [loaded.scores(loaded.features(*word_hashes(data, starts, PUNCTUATION))) for _, data, starts in text_blocks(batch[text])]
            column = pa.array(np.concatenate(found) if found else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(tidy_batches(score), docs.withColumn("score", F.lit(0.0)).schema)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct (word, word before it, class) of every block of labelled texts."""
    for batch in batches:
        toxic = np.asarray(batch[1])
        for first, data, starts in text_blocks(batch[0]):
            words, at = word_hashes(data, starts, PUNCTUATION)
            if not len(words):
                continue
            before = np.concatenate([[np.uint64(0)], words[:-1]])
            before[at[:-1][at[:-1] < len(words)]] = 0  # a text's first word follows nothing
            label = np.repeat(toxic[first : first + len(at) - 1], np.diff(at)).astype(np.uint64)
            _, one = np.unique(mix(words ^ mix(before + label)), return_index=True)
            columns = [words[one].view(np.int64), (mix(before[one]) >> np.uint64(32)).astype(np.uint32).view(np.int32), label[one].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "before", "toxic"])


def _document_counts(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many documents of the partition hold each known word, by its place, and the sum of that over all other words."""
    total = np.zeros(len(known) + 1, np.int64)
    for batch in batches:
        for _, data, starts in text_blocks(batch[0]):
            words, at = word_hashes(data, starts, PUNCTUATION)
            doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
            place = _places(known, words)
            other = place == len(known)
            held = np.unique(doc[~other] * len(known) + place[~other])
            total[:-1] += np.bincount(held % max(1, len(known)), minlength=len(known))[: len(known)]
            total[-1] += len(np.unique(mix(words[other] ^ mix(doc[other].astype(np.uint64)))))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["place", "n"])


def _features(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, starts in text_blocks(batch[0]):
            found = model.features(*word_hashes(data, starts, PUNCTUATION))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, found.T.copy()), batch[1].slice(first, len(found))], names=["a", "b", "c", "toxic"]
            )


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and weights of a lightly regularised logistic regression, by Newton's method."""
    if len(y) == 0:  # nothing is known to be toxic
        return np.array([-30.0, *np.zeros(x.shape[1])])
    if y.min() == y.max():  # nothing to tell apart: everyone gets the share of toxic labels
        return np.array([np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)), *np.zeros(x.shape[1])])
    centre, spread = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - centre) / spread])
    w = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        penalty = np.r_[0, np.full(len(w) - 1, 0.1)]
        step = np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag(penalty + 1e-9), z.T @ (y - p) - penalty * w)
        w += np.clip(step, -5, 5)
    return np.r_[w[0] - (w[1:] * centre / spread).sum(), w[1:] / spread]
