"""Polynomial hashes of text, computed for whole blocks of documents at once.

A prefix array holds, for every position, the running sum of symbol * BASE**position
modulo 2**64. The hash of any span is one subtraction and one multiplication by an
inverse power, so two spans can be compared without looking at their symbols.

Modulo a power of two some long texts collide whatever the base is (the Thue-Morse
sequence and its opposite, for one). Where long spans are compared, sums modulo the
prime 2**31 - 1 confirm them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_POWERS = {b: np.ones(1, np.uint64) for b in (BASE, pow(BASE, -1, 2**64))}
_INVERSE = pow(BASE, -1, 2**64)
PRIME = 2**31 - 1
LONG_SPAN = 256  # the shortest texts that collide whatever the symbols are have 1024
_PRIME_BASE = BASE % PRIME
_PRIME_POWERS = {b: np.ones(1, np.uint64) for b in (_PRIME_BASE, pow(_PRIME_BASE, -1, PRIME))}

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = SPACES.copy()  # white space and ASCII signs other than letters and digits
PUNCTUATION[[b for b in range(0x20, 0x7F) if not chr(b).isalnum()]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept between calls and doubled when too short."""
    p = _POWERS[base]
    while len(p) < n:
        p = np.concatenate([p, p * np.uint64(pow(base, len(p), 2**64))])
    _POWERS[base] = p
    return p[:n]


def _prime_powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo PRIME, kept like _powers."""
    p = _PRIME_POWERS[base]
    while len(p) < n:
        p = np.concatenate([p, p * np.uint64(pow(base, len(p), PRIME)) % np.uint64(PRIME)])
    _PRIME_POWERS[base] = p
    return p[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class PrefixHashes:
    """Prefix array over a sequence of symbols (bytes, or hashes of words)."""

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        self._sums = np.zeros(self.n + 1, np.uint64)
        self._symbols = symbols
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * _powers(BASE, self.n), out=self._sums[1:])

    @cached_property
    def _prime_sums(self) -> np.ndarray:
        """Sums that have the right remainders modulo PRIME: terms below PRIME stay exact for 2**33 symbols, products of bytes for 2**25."""
        powers = _prime_powers(_PRIME_BASE, self.n)
        if self._symbols.dtype == np.uint8 and self.n <= 1 << 25:
            terms = (self._symbols.astype(np.uint64) + np.uint64(1)) * powers
        else:
            terms = (self._symbols.astype(np.uint64) % np.uint64(PRIME) + np.uint64(1)) * powers % np.uint64(PRIME)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def prime_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans [start, end) modulo PRIME."""
        inverse = _prime_powers(pow(_PRIME_BASE, -1, PRIME), self.n + 1)[start]
        return (self._prime_sums[end] - self._prime_sums[start]) % np.uint64(PRIME) * inverse % np.uint64(PRIME)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans [start, end); equal spans have equal hashes wherever they lie."""
        return mix(self._unmixed(start, end))

    def _unmixed(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * _powers(_INVERSE, self.n + 1)[start]

    def windows(self, width: int) -> np.ndarray:
        """Hash of every window of the given width, by its first position."""
        if self.n < width:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:-width]) * _powers(_INVERSE, self.n + 1 - width))

    def common_beginning(self, other: PrefixHashes) -> int:
        """Length of the longest common run at the start of both, always exact.

        BASE is odd, so the first symbols that differ give different sums.
        """
        n = min(self.n, other.n)
        same = self._sums[1 : n + 1] == other._sums[1 : n + 1]
        return n if same.all() else int(same.argmin())

    def common_extension(self, a: np.ndarray, b: np.ndarray, other: PrefixHashes | None = None) -> np.ndarray:
        """Length of the longest common run that starts at a and at b (in other, if given), by binary search."""
        other = other or self
        a, b = np.broadcast_arrays(np.asarray(a, np.int64), np.asarray(b, np.int64))
        most = np.minimum(self.n - a, other.n - b)
        from_a, from_b = self._sums[a], other._sums[b]
        by_a, by_b = _powers(_INVERSE, self.n + 1)[a], _powers(_INVERSE, other.n + 1)[b]
        found = _longest(most, lambda n: (self._sums[a + n] - from_a) * by_a == (other._sums[b + n] - from_b) * by_b)
        if found.max(initial=0) < LONG_SPAN:
            return found
        same = lambda n: self.prime_spans(a, a + n) == other.prime_spans(b, b + n)
        return found if same(found).all() else _longest(found, same)


def _longest(most: np.ndarray, same: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The largest lengths up to most for which same holds, by binary search."""
    low, high = np.zeros(most.shape, np.int64), most
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = same(middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def stable_order(bucket: np.ndarray) -> np.ndarray:
    """Order by small bucket numbers that keeps the order inside each bucket."""
    return np.argsort(bucket.astype(np.uint16 if bucket.max(initial=0) < 1 << 16 else np.int64), kind="stable")


def text_blocks(texts: pa.Array, size: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into blocks of whole documents of about size bytes.

    Yields (first row, UTF-8 bytes of the block, start of each document and the end
    of the last one). Null texts count as empty; one longer text is one block.
    """
    if len(texts) == 0:
        return
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, starts: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block, A-Z lower-cased, and where each document's words start.

    Words are maximal runs of bytes that separators (a table of 256 flags) does not hold.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)  # a document ends before this byte
    cut[starts] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return PrefixHashes(LOWER[data]).spans(begin, end), np.searchsorted(begin, starts)


def shingles(words: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of width-word shingles, sorted within each document, and where each document's start.

    A document with fewer words than width has one shingle: all of its words.
    """
    n = np.diff(starts)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    doc = np.repeat(np.arange(len(n)), count)
    first = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + starts[doc]
    last = np.minimum(first + width, starts[doc + 1])
    values = PrefixHashes(words).spans(first, last)
    ends = np.cumsum(count)
    for a, b in zip((ends - count).tolist(), ends.tolist(), strict=True):
        values[a:b].sort()
    keep = np.ones(len(doc), bool)
    keep[1:] = (doc[1:] != doc[:-1]) | (values[1:] != values[:-1])
    doc, values = doc[keep], values[keep]
    return values, np.searchsorted(doc, np.arange(len(n) + 1))
