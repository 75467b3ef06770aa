"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiguard.llm.memory import tidy_batches

# Letters, digits and signs up to U+024F without separators U+001C-U+001F, U+0085 and U+00A0 and without U+0130:
# here lower() and split() do what the tokenizer's own normaliser and splitter do.
PLAIN = re.compile("[\t-\r -~¡-įı-ɏ]*")
CACHED_WORDS = 900_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of whole texts, with the ids of each word kept for the next time it occurs."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.spelled: dict[str, str] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids per text as little-endian unsigned 32-bit integers."""
        split = [t.lower().split() if "<|" not in t and PLAIN.fullmatch(t) else None for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        for word in {w for words in split if words for w in words} - self.words.keys():
            self.words[word] = self._word(word)
        return [self._whole(t) if words is None else b"".join(map(self.words.__getitem__, words)) for t, words in zip(texts, split, strict=True)]

    def _word(self, word: str) -> bytes:
        """Ids of a word without white space; letters and the signs after them are separate pieces to the tokenizer."""
        letters = word.rstrip(".,;:!?")
        if not letters.isalpha():
            return self._whole(word)
        if len(letters) < len(word):
            ids = self.words.get(letters) or self.words.setdefault(letters, self._word(letters))
            signs = word[len(letters) :]
            return ids + (self.words.get(signs) or self.words.setdefault(signs, self._whole(signs)))
        if not word.isascii():  # the model reads each byte as one character
            word = "".join(self.spelled.get(c) or self.spelled.setdefault(c, self._spell(c)) for c in word)
        return np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()

    def _spell(self, letter: str) -> str:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Tokenize documents, end each with end_id and cut those longer than capacity.

    One row per piece: doc_id, piece (from 0), start, length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers) and, if asked for, ids (those bytes).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)  # with the words it keeps it goes when the task ends
        end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, ids in zip(part[0].to_pylist(), tokenizer.encode([t or "" for t in part[1].to_pylist()]), strict=True):
                    ids += end
                    for n, first in enumerate(range(0, len(ids), step)):
                        piece = ids[first : first + step]
                        rows.append((doc_id, n, first // 4, len(piece) // 4, zlib.crc32(piece), piece)[: 5 + with_ids])
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types[: 5 + with_ids], strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names[: 5 + with_ids])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy_batches(cut), PIECE + ", ids binary" * with_ids)


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1, capacity: int = 4096, with_ids: bool = False, group_rows: int = 16_000
) -> DataFrame:
    """Pack all documents into as few sequences of at most capacity tokens as possible.

    docs needs doc_id and text; other columns are ignored. Null texts are empty and
    hold only end_id; repeated ids and rows are packed each for itself. The tokenizer
    file defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names; every
    executor must see it. Returns the pieces (see token_pieces) with sequence_id and
    offset, gapless from 0; ids in the order of offset are the sequence's tokens.

    Pieces are dealt at random into groups of about group_rows, and each group is
    packed by pack_lengths. A group leaves about one sequence partly filled, whatever
    the size of the corpus.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    groups = int((rows + (size or 0) / 3 / capacity) // group_rows + 1)
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity, with_ids)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups)))

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        return place_pieces(group.drop_columns("group"), capacity, key[0].as_py() << 32)

    return dealt.groupBy("group").applyInArrow(pack, PIECE + ", ids binary" * with_ids + ", sequence_id long, offset long")


def place_pieces(pieces: pa.Table, capacity: int, first_id: int) -> pa.Table:
    """Add sequence_id (from first_id) and offset to a group of pieces; the ids, by far the most of it, are not copied."""
    order = pc.sort_indices(pieces, [(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")]).to_numpy()
    lengths = pieces["length"].to_numpy()[order]
    bins = pack_lengths(lengths, capacity)
    by_bin = np.argsort(bins, kind="stable")
    order, lengths, bins = order[by_bin], lengths[by_bin], bins[by_bin]
    start = np.cumsum(lengths) - lengths
    sequence_id, offset = np.empty((2, len(bins)), np.int64)
    sequence_id[order] = first_id + bins
    offset[order] = start - start[np.searchsorted(bins, bins)]
    return pieces.append_column("sequence_id", pa.array(sequence_id)).append_column("offset", pa.array(offset))


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin number for every length, in few bins of the given capacity.

    Best-fit decreasing gives the start. A local search then takes the emptiest bin
    and moves its documents into other underfull bins, one by one, or exchanges one or
    two of them for a smaller document there. Each step makes a fuller bin fuller, so
    the sum of squared fills rises until the emptiest bin is empty or no step is left.
    """
    bins = np.zeros(len(lengths), np.int64)
    gaps: list[int] = []
    by_gap: dict[int, list[int]] = {}
    open_gaps = 0  # bit g: a bin with gap g exists
    for item in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[item])
        fitting = open_gaps >> n
        if fitting:
            gap = n + (fitting & -fitting).bit_length() - 1
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                open_gaps &= ~(1 << gap)
        else:
            gap, chosen = capacity, len(gaps)
            gaps.append(capacity)
        bins[item], gaps[chosen] = chosen, gap - n
        if gap > n:
            by_gap.setdefault(gap - n, []).append(chosen)
            open_gaps |= 1 << (gap - n)
    return _search(lengths, bins, np.array(gaps, np.int64), capacity)


def _search(lengths: np.ndarray, bins: np.ndarray, gaps: np.ndarray, capacity: int) -> np.ndarray:
    fewest = -(-int(lengths.sum()) // capacity)
    used = len(gaps)
    while used > fewest:
        donor = int(gaps.argmax())
        if not _step(lengths, bins, gaps, donor):
            break
        if gaps[donor] == capacity:
            gaps[donor] = -1  # empty: closed for good
            used -= 1
    return bins


def _step(lengths: np.ndarray, bins: np.ndarray, gaps: np.ndarray, donor: int) -> bool:
    """One move or exchange that takes tokens out of the donor bin; False if there is none."""
    own = np.flatnonzero(bins == donor)
    own = own[np.argsort(-lengths[own])]
    others = gaps.copy()
    others[donor] = -1
    for item in own:  # a move into the tightest gap
        n = lengths[item]
        fits = np.flatnonzero(others >= n)
        if len(fits):
            target = fits[others[fits].argmin()]
            bins[item] = target
            gaps[target] -= n
            gaps[donor] += n
            return True
    room = np.where(bins == donor, -1, lengths + others[bins])
    for out in [*((i,) for i in own), *combinations(own[:12], 2)]:  # one for one, then two for one
        n = lengths[list(out)].sum()
        fits = np.flatnonzero((room >= n) & (lengths < n))
        if len(fits):
            back = fits[lengths[fits].argmin()]
            target, gain = bins[back], n - lengths[back]
            bins[list(out)], bins[back] = target, donor
            gaps[target] -= gain
            gaps[donor] += gain
            return True
    return False
