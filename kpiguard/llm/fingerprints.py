"""Document fingerprints from prefix polynomial hashes, and how edits change them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiguard.llm.hashing import PrefixHashes

WINDOW_BYTES = 24
SKETCH_SIZE = 64
RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


class Print:
    """Prefix hashes of a text's UTF-8 bytes and its windows in hash order.

    Windows are WINDOW_BYTES wide; a shorter text has one window, an empty one none.
    """

    def __init__(self, text: str):
        self.hashes = PrefixHashes(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8))
        self.n = self.hashes.n
        self.width = min(WINDOW_BYTES, self.n)
        self.windows = self.hashes.windows(self.width) if self.n else np.zeros(0, np.uint64)
        self.order = np.argsort(self.windows, kind="stable")  # repeats keep their order, so that common runs stay whole
        self.ranked = self.windows[self.order]

    def hex(self) -> str:
        """Both hashes of the whole text, its length in bytes and its smallest distinct window hashes, 16 digits each."""
        few = SKETCH_SIZE
        while len(low := _distinct(self.ranked[:few])) < SKETCH_SIZE and few < len(self.ranked):
            few *= 4  # many repeated windows
        start, end = np.array([0]), np.array([self.n])
        whole = [self.hashes.spans(start, end), self.hashes.prime_spans(start, end)]
        return np.concatenate([*whole, np.array([self.n], np.uint64), low[:SKETCH_SIZE]]).astype(">u8").tobytes().hex()


def _distinct(ranked: np.ndarray) -> np.ndarray:
    """Sorted values without their repeats."""
    return ranked[np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(ranked)])]


def shared_bytes(a: Print, b: Print, head: int) -> int:
    """How many bytes of a lie in runs of at least a window that b holds too, wherever they stand there.

    head is the length of their common beginning.
    """
    if a.width != b.width or not a.n:
        return 0
    head = head if head >= a.width else 0
    first = max(0, head - a.width + 1)  # earlier windows lie in the common beginning
    order = a.order[a.order >= first] if first else a.order
    windows = a.windows[order]  # in hash order, which is much faster to look up
    place = np.minimum(np.searchsorted(b.ranked, windows), len(b.ranked) - 1)
    found = b.ranked[place] == windows
    if not found.any():
        return head
    match = np.full(len(a.windows), -1)
    match[order[found]] = b.order[place[found]]
    start = np.flatnonzero(match >= 0)
    at = match[start]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 1) | (np.diff(at) != 1)  # others continue the run before them
    start, at = start[new], at[new]
    end = start + a.hashes.common_extension(start, at, b.hashes)
    reached = np.maximum.accumulate(np.concatenate([[head], end]))[:-1]
    return head + int(np.maximum(end - np.maximum(start, reached), 0).sum())


def likeness(a: Print, b: Print) -> float:
    """Share of both texts' bytes that lie in common runs of at least a window, 1 for two empty texts."""
    if not a.n + b.n:
        return 1.0
    head = a.hashes.common_beginning(b.hashes)
    return (shared_bytes(a, b, head) + shared_bytes(b, a, head)) / (a.n + b.n)


def fingerprint_edits(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every document and the same document with its second half overwritten by the next one.

    docs needs doc_id and text; other columns are ignored. The edited text keeps the
    first half; its last floor(n/2) code points are replaced by the first as many of
    the next document in ascending doc_id (all, if it has fewer; the first document
    follows the last). Null texts are empty, null ids come first, rows with the same
    id are ordered by text. Returns one row per input row, see RESULT. Different texts
    have different fingerprints; near_edited and near_next are the likeness of the
    document to its edited text and to the next document.

    Documents are dealt into id ranges and read in order inside each range. The first
    document of a range is also sent to the range before it, so every text crosses
    the network once and only one document per range does so twice.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(2**63))).alias("key"))
    cuts = docs.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 10000)).first()[0] or []
    own = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda c: c < F.col("key")))
    firsts = sorted(docs.select("key").groupBy(own.alias("range")).agg(F.min("key")).collect())
    before = {key: firsts[i - 1][0] for i, (_, key) in enumerate(firsts)}
    if not before:
        return spark.createDataFrame([], RESULT)
    previous = F.map_from_arrays(F.array(*map(F.lit, before)), F.array(*map(F.lit, before.values())))
    is_first = F.col("key").isin(*before)
    places = F.array(F.struct(own.alias("range"), F.lit(False).alias("edge")))
    twice = F.concat(places, F.array(F.struct(previous[F.col("key")].alias("range"), F.lit(True).alias("edge"))))
    placed = docs.select("doc_id", "text", "key", F.explode(F.when(is_first, twice).otherwise(places)).alias("at"))
    ordered = (
        placed.select("doc_id", "text", "key", "at.range", "at.edge")
        .repartition(ranges, "range")
        .sortWithinPartitions("range", "edge", "key", "text")
        .select("doc_id", "text", "range", "edge")
    )
    return ordered.mapInArrow(_edits, RESULT)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting = None  # the document whose successor comes next
    for batch in batches:
        rows = []
        for doc_id, text, at, edge in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if edge and (waiting is None or waiting[2] != at):
                continue  # a repeated id at the start of the next range
            current = Print(text)
            if waiting is not None:
                rows.append(_edited(*waiting[:2], waiting[3], text, current))
            waiting = None if edge else (doc_id, text, at, current)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2, strict=True)],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )


def _edited(doc_id: int | None, text: str, own: Print, after: str, after_print: Print) -> tuple:
    cut = len(text) // 2
    edited = text[: len(text) - cut] + after[:cut]
    changed = Print(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), digest, own.hex(), changed.hex(), likeness(own, changed), likeness(own, after_print)
