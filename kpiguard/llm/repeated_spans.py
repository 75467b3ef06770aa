"""Remove every byte that lies in a long string occurring more than once in the corpus.

Sorting all suffixes of a corpus costs many times its size on disk. As induced sorting
does, this operator treats only sampled suffixes first: those that start at a local
minimum of a rolling hash, so that equal strings are sampled at the same places. Only
where sampled suffixes share a long prefix with another one are all positions between
the samples compared as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiguard.llm.columns import with_plain_names
from kpiguard.llm.hashing import PrefixHashes, stable_order
from kpiguard.llm.memory import tidy_batches, tidy_group

SAMPLE_BUCKET_BYTES = 100 << 20
STRING_BUCKET_BYTES = 10 << 20  # a bucket takes about ten times as much memory
FLUSHED_HASHES = 1 << 20
HASH_BYTES = 7
PACKED = "bucket int, owners binary, counts binary, hashes binary"
ADDED = ["n_bytes", "n_removed", "n_spans", "kept"]


def remove_repeated_spans(docs: DataFrame, length: int = 200, as_text: bool = False) -> DataFrame:
    """Cut out all bytes covered by a length-byte string that also starts anywhere else.

    docs needs doc_id and text. Texts are taken as UTF-8, null as empty; strings never
    cross documents, may overlap, and are judged on the input, so all occurrences go,
    the first one too. Texts shorter than length stay whole. All columns are kept, and
    n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining bytes)
    are added; columns with these names are replaced. Repeated ids and rows are allowed.

    Equal texts are compared once. The text crosses the network once: the pass that
    compares strings and the pass that cuts them read the same shuffled documents.
    """
    docs = docs.drop(*ADDED)
    original, docs = docs.columns, with_plain_names(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    samples, strings = size // SAMPLE_BUCKET_BYTES + 1, size // STRING_BUCKET_BYTES + 1
    docs = docs.withColumn("owner", F.xxhash64(F.coalesce("text", F.lit(""))))

    def sampled(owner: int, text: str, found: None) -> np.ndarray:
        return SampledText(text, length).sample_hashes

    def compared(owner: int, text: str, found: list | None) -> np.ndarray:
        t = SampledText(text, length)
        return t.strings[t.open_positions(_flags(t.sample_hashes, found, samples))]

    sampled_again = _repeated(docs.select("owner", "text", F.lit(None).cast("string").alias("found")), sampled, samples)
    ids = docs.select("doc_id", "owner")
    owners = ids.groupBy("owner").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    owners = owners.join(sampled_again.hint("shuffle_hash"), "owner", "left").checkpoint()

    # Of equal texts only the one with the smallest id is compared; longer ones are removed as a whole.
    first = _with(docs, owners.where("found IS NOT NULL").select("doc_id", "owner", "found"), "inner")
    again = _repeated(first.select("owner", "text", "found", *[c for c in docs.columns if c not in ("owner", "text")]), compared, strings)
    cuts = owners.where("copies = 1").select("doc_id", "owner", "found").join(again.withColumnRenamed("found", "cuts"), "owner")
    copied = ids.join(owners.where("copies > 1").select("owner"), "owner").distinct().withColumn("copied", F.lit(True))
    notes = cuts.select("doc_id", "owner", "found", "cuts", F.lit(False).alias("copied")).unionByName(copied, allowMissingColumns=True)
    rows = _with(docs, notes, "left")
    names = [c for c in docs.columns if c != "owner"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = []
            for text, found, cuts, copied in zip(*(batch[c].to_pylist() for c in ("text", "found", "cuts", "copied")), strict=True):
                data = (text or "").encode()
                if copied:
                    spans = [(0, len(data))] if len(data) >= length else []
                elif cuts:
                    t = SampledText(text, length)
                    places = t.open_positions(_flags(t.sample_hashes, found, samples))
                    spans = covered(places[_flags(t.strings[places], cuts, strings)], length)
                else:
                    spans = []
                ends = [0, *(x for span in spans for x in span), len(data)]
                parts = [data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)]
                kept = "".join(p.decode(errors="ignore") for p in parts) if as_text else b"".join(parts)
                added.append((len(data), len(data) - sum(map(len, parts)), len(spans), kept))
            columns = zip(*added, strict=True) if added else [[]] * 4
            types = [pa.int64()] * 3 + [pa.string() if as_text else pa.binary()]
            new = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *new], names=[*names, *ADDED])

    types = ["long"] * 3 + ["string" if as_text else "binary"]
    schema = docs.select(*names, *[F.lit(None).cast(t).alias(c) for c, t in zip(ADDED, types, strict=True)]).schema
    return rows.mapInArrow(tidy_batches(cut), schema).toDF(*original, *ADDED)


def _with(docs: DataFrame, notes: DataFrame, how: str) -> DataFrame:
    """Documents with what is known about them; the key is spelled so that null ids match too."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    notes = notes.withColumn("_key", key).drop("doc_id").withColumnRenamed("owner", "_owner").distinct()
    docs = docs.withColumn("_key", key)
    same = (docs["_key"] == notes["_key"]) & (docs["owner"] == notes["_owner"])
    return docs.join(notes.hint("shuffle_hash"), same, how).drop("_key", "_owner")


class SampledText:
    """Rolling hashes of a text: all strings of one length, and the samples that stand for them."""

    def __init__(self, text: str | None, length: int):
        data = np.frombuffer((text or "").encode(), np.uint8)
        hashes = PrefixHashes(data)
        self.strings = hashes.windows(length)
        self.sample_hashes = np.zeros(0, np.uint64)
        self.sample_of = np.zeros(0, np.int64)
        if len(self.strings):
            part = max(1, length * 9 // 16)
            parts = hashes.windows(part)
            bits = np.uint64(len(parts).bit_length())
            ranked = (parts >> bits << bits) | np.arange(len(parts), dtype=np.uint64)  # of equal minima the first
            lowest = sliding_minimum(ranked, length - part + 1) & ((np.uint64(1) << bits) - np.uint64(1))
            new = np.r_[True, lowest[1:] != lowest[:-1]]
            self.sample_hashes = parts[lowest[new].astype(np.int64)]
            self.sample_of = np.cumsum(new) - 1

    def open_positions(self, repeated: np.ndarray) -> np.ndarray:
        """Where strings start whose sample occurs more than once."""
        return np.flatnonzero(repeated[self.sample_of])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of the given width, from running minima inside blocks of that width."""
    n = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def covered(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs covered by strings of the given length that start at the ascending positions."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.r_[0, new + 1]].tolist(), (starts[np.r_[new, len(starts) - 1]] + length).tolist(), strict=True))


def _repeated(texts: DataFrame, hashes_of, buckets: int) -> DataFrame:
    """Which of the hashes of each text occur more than once among the hashes of all distinct texts.

    Returns owner and found: for every bucket with a repeated hash its number and one
    bit per hash of the owner in it, in the order of the text.
    """

    def pack(owners: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        counts = np.array([len(h) for h in found])
        hashes = np.concatenate(found)
        owner = np.repeat(np.arange(len(owners)), counts)
        bucket = (hashes % np.uint64(buckets)).astype(np.int32)
        order = stable_order(bucket)
        bucket, owner = bucket[order], owner[order]
        rest = (hashes[order] // np.uint64(buckets)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
        new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (bucket[1:] != bucket[:-1])])
        counts, names = np.diff(np.r_[new, len(owner)]).astype(np.uint32), np.array(owners, np.int64)[owner[new]]
        cut = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        ends, heads = np.r_[cut[1:], len(owner)], np.searchsorted(new, np.r_[cut, len(owner)])
        part = lambda x: [x[a:b].tobytes() for a, b in zip(heads[:-1], heads[1:], strict=True)]
        return pa.RecordBatch.from_pydict({
            "bucket": bucket[cut], "owners": part(names), "counts": part(counts),
            "hashes": pa.array([rest[a:b].tobytes() for a, b in zip(cut, ends, strict=True)], pa.binary()),
        })

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, found, held, seen = [], [], 0, set()
        for batch in batches:
            for owner, text, note in zip(*(batch[c].to_pylist() for c in range(3)), strict=True):
                if owner in seen or not len(hashes := hashes_of(owner, text, note)):
                    continue
                seen.add(owner)
                owners.append(owner)
                found.append(hashes)
                held += len(hashes)
                if held >= FLUSHED_HASHES:
                    yield pack(owners, found)
                    owners, found, held = [], [], 0
        if owners:
            yield pack(owners, found)

    def match(table: pa.Table) -> pa.Table:
        owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32).astype(np.int64)
        packed = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
        values = np.zeros((len(packed), 8), np.uint8)
        values[:, :HASH_BYTES] = packed
        values = values.view("<u8").ravel()
        first = np.cumsum(counts) - counts
        once = np.zeros(len(owners), bool)
        once[np.unique(owners, return_index=True)[1]] = True  # equal texts from several partitions count once
        place = np.flatnonzero(np.repeat(once, counts))
        order = place[np.argsort(values[place])]
        same = values[order[1:]] == values[order[:-1]]
        repeated = np.zeros(len(values), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        total = np.r_[0, np.cumsum(repeated)]
        hit = np.flatnonzero(total[first + counts] > total[first])
        hit = hit[stable_order(owners[hit] % buckets)]
        parts = owners[hit] % buckets
        cut = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]][: len(parts)])
        bits = [np.packbits(repeated[a : a + n]).tobytes() for a, n in zip(first[hit].tolist(), counts[hit].tolist(), strict=True)]
        answers = pa.StructArray.from_arrays([pa.array(owners[hit]), pa.array(bits, pa.binary())], ["owner", "bits"])
        return pa.table({
            "part": parts[cut], "bucket": np.full(len(cut), table["bucket"][0].as_py(), np.int32),
            "answers": pa.ListArray.from_arrays(pa.array(np.r_[cut, len(hit)], pa.int32()), answers),
        })

    def gather(table: pa.Table) -> pa.Table:
        answers = table["answers"].combine_chunks()
        bucket = np.repeat(table["bucket"].to_numpy(), answers.value_lengths().to_numpy())
        owner, bits = answers.flatten().flatten()
        order = np.argsort(owner.to_numpy(), kind="stable")
        owner = owner.to_numpy()[order]
        new = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        found = pa.StructArray.from_arrays([pa.array(bucket[order]), bits.take(pa.array(order))], ["bucket", "bits"])
        return pa.table({"owner": owner[new], "found": pa.ListArray.from_arrays(pa.array(np.r_[new, len(owner)], pa.int32()), found)})

    return (
        texts.mapInArrow(tidy_batches(emit), PACKED)
        .groupBy("bucket").applyInArrow(tidy_group(match), "part long, bucket int, answers array<struct<owner: long, bits: binary>>")
        .groupBy("part").applyInArrow(tidy_group(gather), "owner long, found array<struct<bucket: int, bits: binary>>")
    )


def _flags(hashes: np.ndarray, found: list | None, buckets: int) -> np.ndarray:
    """Which hashes of a text are repeated, from the bits kept per bucket."""
    flags = np.zeros(len(hashes), bool)
    bucket = hashes % np.uint64(buckets)
    order = stable_order(bucket)
    ranked = bucket[order]
    for entry in found or ():
        a, b = np.searchsorted(ranked, [entry["bucket"], entry["bucket"] + 1])
        flags[order[a:b]] = np.unpackbits(np.frombuffer(entry["bits"], np.uint8), count=b - a).astype(bool)
    return flags

