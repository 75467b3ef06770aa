"""Stretches of text that repeat themselves over and over, found by extending seeds along diagonals.

A run with period q is a longest stretch in which words q apart are equal; it counts from
MIN_REPEATS periods and MIN_WORDS words on, and q is its smallest period. Such a run agrees with
itself, shifted by q, over at least 3 q words. For the periods from 2^j to 2^(j+1) - 1 that guarantees
common stretches of 2^(j+1) words, so word sequences of this length are indexed, and every two
neighbouring occurrences in one document whose distance is such a period are a seed. Inside a run
neighbouring occurrences are always exactly one period apart, because the sequence is at least q - 1
words long. The number of seeds therefore stays below the number of words in each of the log2(n) steps.

Sequences are named exactly (a sequence of 2k words by the names of its halves), not by hashes. Only
sequences that recur in their document can be part of a longer one that does, so most text leaves the
search after the first steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from kpiguard.llm.hashing import SPACES, text_blocks

MIN_REPEATS = 4
MIN_WORDS = 6
RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
FOUND = StructType().add("runs", ArrayType(RUN)).add("collapsed", StringType())


def split_block(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of a block of documents as an Arrow array, and where each document's words start in it."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACES[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)  # a document ends before this byte
    cut[starts] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    offsets = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int64)
    letters = pa.py_buffer(data[inside[1:-1]])
    words = pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(offsets), letters])
    return words, np.searchsorted(begin, starts)


def seeds(codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods at which a document may agree with itself; one pair of arrays for each size of period."""
    ends = np.repeat(starts[1:], np.diff(starts))  # of the document that holds each word
    names, size = codes.astype(np.int64), 1
    places = np.arange(len(codes))
    while True:
        places = places[places + 2 * size <= ends[places]]
        places = places[(names[places] >= 0) & (names[places + size] >= 0)]
        if not len(places):
            return
        pair = names[places] * (names.max(initial=0) + 1) + names[places + size]
        order = np.argsort(pair, kind="stable")
        places, pair = places[order], pair[order]
        lag = np.diff(places)
        same = (np.diff(pair) == 0) & (ends[places[1:]] == ends[places[:-1]])
        found = same & (lag >= size) & (lag < 2 * size)
        yield places[:-1][found], lag[found]
        recurs = np.append(same, False) | np.append(False, same)
        new = np.append(True, np.diff(pair) != 0)
        names = np.full(len(codes), -1)
        names[places[recurs]] = np.cumsum(new)[recurs]
        places, size = np.sort(places[recurs]), 2 * size


def agreement(codes: np.ndarray, at: int, period: int, stop: int, step: int) -> int:
    """How many words from at on, going forwards (step 1) or backwards (-1) up to stop, equal the word a period later."""
    done, chunk, total = 0, 64, (stop - at) * step
    while done < total:
        size = min(chunk, total - done)
        here = np.arange(at + step * done, at + step * (done + size), step)
        differ = codes[here] != codes[here + period]
        if differ.any():
            return done + int(differ.argmax())
        done, chunk = done + size, chunk * 2
    return total


def find_runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All runs of a block as rows (document, start, length, period), in this order.

    codes numbers the words of all documents; starts holds each document's first word and the end.
    """
    runs = []
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    for places, lags in seeds(codes, starts):
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        # A seed next to the one before it on its diagonal lies in the same stretch.
        first = np.append(True, (np.diff(places) != 1) | (np.diff(lags) != 0))[: len(places)]
        covered: dict[int, int] = {}  # how far each lag's stretches reach
        for at, period in zip(places[first].tolist(), lags[first].tolist(), strict=True):
            if at < covered.get(period, 0):
                continue
            doc = owner[at]
            end = at + agreement(codes, at, period, int(starts[doc + 1]) - period, 1)
            begin = at - agreement(codes, at - 1, period, int(starts[doc]) - 1, -1)
            covered[period] = end
            length = end - begin + period
            if length >= max(MIN_WORDS, MIN_REPEATS * period):
                runs.append((doc, begin - starts[doc], length, period))
    found = np.array(runs, np.int64).reshape(-1, 4)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def collapse(texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Runs and collapsed text of every text, block by block."""
    for _, data, starts in text_blocks(texts):
        words, first = split_block(data, starts)
        runs = find_runs(words.dictionary_encode().indices.to_numpy(), first)
        begin = runs[:, 1] + first[runs[:, 0]]
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, begin + runs[:, 3], 1)
        np.add.at(dropped, begin + runs[:, 2], -1)
        keep = np.cumsum(dropped[:-1]) == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[first]
        text = pc.binary_join(pa.LargeListArray.from_arrays(kept, words.filter(pa.array(keep))), pa.scalar(" ", words.type))
        fields = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], ["start", "length", "period"])
        yield pa.ListArray.from_arrays(np.searchsorted(runs[:, 0], np.arange(len(first))).astype(np.int32), fields), text


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its ``runs`` and its ``collapsed`` text.

    Words are longest stretches without white space. ``runs`` holds (start, length, period) in words, by
    start and period. The collapsed text keeps the first period of every run and all words outside runs,
    joined by single spaces. Null and empty texts have no runs and an empty collapsed text; repeated rows
    and null ids get a row each; other columns are ignored. No row leaves its task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for runs, text in collapse(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(text)), runs, text.cast(pa.string())],
                                                 ["doc_id", "runs", "collapsed"])
                done += len(text)

    return docs.select("doc_id", "text").mapInArrow(run, StructType([docs.schema["doc_id"], *FOUND.fields]))
