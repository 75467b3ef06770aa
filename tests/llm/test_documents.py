"""Document operators against plain-Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from kpiguard.llm.components import connected_components, smallest_reachable
from kpiguard.llm.fingerprints import fingerprint_edits
from kpiguard.llm.near_duplicates import _joining, _signatures, keep_one_of_each, near_duplicate_groups
from kpiguard.llm.packing import WordTokenizer, pack_documents, pack_lengths, place_pieces
from kpiguard.llm.repeated_spans import remove_repeated_spans
from kpiguard.llm.sharding import quotas, shard_documents

SCHEMA = "doc_id long, text string, source string, owner string, bucket int"


def made_up_documents() -> list[tuple]:
    """Random words with exact copies, near copies, a shared passage, repeats inside a text and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [text(rng.choice([1, 3, 5, 6, 8, 12, 40, 150, 400])) for _ in range(120)]
    for base in texts[:40]:
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        texts += [base, " ".join(words), " ".join([*words, *rng.choices(vocabulary, k=len(words) // 6)])]
    passage = text(60)
    texts += [f"{text(30)} {passage} {text(30)}" for _ in range(6)] + [f"{passage}\n{passage}", "ab" * 300, "", " \n\t", "ÀB cd\tEF", None, None]
    rows = [(i * 3, t, "s", "mine", 7) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, text(50), None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)


def shingle_set(text: str | None) -> set:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_comparing_all_pairs(docs):
    rows = [r for r in made_up_documents() if r[0] is not None]
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= 75 * (len(sets[a]) + len(sets[b]) - same) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    found = near_duplicate_groups(docs.where("doc_id IS NOT NULL"))
    assert sorted(map(tuple, found.collect())) == sorted((r[0], len(sets[r[0]]), group[r[0]]) for r in rows)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    # one row each, also of the repeated row, and the row without an id
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [*set(group.values()), None]))


def test_many_similar_members_give_few_links():
    rng = np.random.default_rng(3)
    shared = np.sort(rng.integers(0, 1 << 40, 90, np.uint64))
    sets = [np.sort(np.r_[shared, rng.integers(0, 1 << 40, 10, np.uint64)]) for _ in range(60)] + [rng.integers(0, 1 << 40, 100, np.uint64)]
    tokens = pa.array([s.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for s in sets], pa.binary())
    x, y = np.triu_indices(len(sets), 1)
    links = _joining(x, y, np.arange(len(sets)) // 2, tokens, 75)
    assert len(links) == 29  # 30 components of similar sets become one; the last set is like none of them
    assert set(smallest_reachable(*links.T // 2)[1].tolist()) == {0}


@pytest.mark.parametrize("block_edges", [8, 1 << 19])
def test_components_do_not_depend_on_the_size_of_blocks(spark, block_edges):
    chain = [(i + 1, i) for i in range(40)]
    random.Random(1).shuffle(chain)
    edges = [*chain, (50, 60), (60, 50), (70, 60), (80, 80), (None, 90)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(3), block_edges)
    assert sorted(map(tuple, found.collect())) == [*((i, 0) for i in range(41)), (50, 50), (60, 50), (70, 50), (80, 80)]


def test_repeated_spans_match_counting_all_strings(docs):
    length = 40
    rows = made_up_documents()
    texts = [(r[1] or "").encode() for r in rows]
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    expected = []
    for row, data in zip(rows, texts, strict=True):
        gone = set()
        for i in range(len(data) - length + 1):
            if count[data[i : i + length]] > 1:
                gone.update(range(i, i + length))
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        expected.append((str(row[0]), len(gone), len([i for i in gone if i - 1 not in gone]), kept.hex()))
    found = remove_repeated_spans(docs, length)
    assert found.columns == ["doc_id", "text", "source", "owner", "bucket", "n_bytes", "n_removed", "n_spans", "kept"]
    assert sorted((str(r.doc_id), r.n_removed, r.n_spans, r.kept.hex()) for r in found.collect()) == sorted(expected)


def test_packed_pieces_restore_every_document(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(docs, path, capacity=64, with_ids=True).collect()
    tokenizer = WordTokenizer(path).tokenizer
    expected = sorted([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in made_up_documents() if r[0] not in (0, None))
    texts: dict = {}
    for r in sorted(rows, key=lambda r: r.start):
        texts.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert sorted(v for k, v in texts.items() if k not in (0, None)) == expected
    places: dict = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert places.setdefault(r.sequence_id, 0) == r.offset
        places[r.sequence_id] += r.length
    total = sum(places.values())
    assert max(places.values()) <= 64 and len(places) <= 1.02 * total / 64 + 1


def test_pieces_get_their_places_without_copies_of_their_ids():
    lengths = [3, 5, 2, 4, 1]
    pieces = pa.table({"doc_id": [5, 4, None, 2, 1], "piece": [0] * 5, "ids_crc32": [0] * 5, "length": lengths, "ids": [b"1234" * n for n in lengths]})
    placed = place_pieces(pieces, capacity=8, first_id=100)
    assert placed["ids"].chunk(0).buffers()[2].address == pieces["ids"].chunk(0).buffers()[2].address
    taken = Counter((r["sequence_id"], r["offset"] + i) for r in placed.to_pylist() for i in range(r["length"]))
    assert set(taken) == {(100, i) for i in range(8)} | {(101, i) for i in range(7)} and max(taken.values()) == 1


def test_words_are_tokenized_as_whole_texts_are():
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Don't stop, it's 12.5% (maybe)... ok?!", "Été ÀÉÎ straße, ÄÖ;", "a b\x1fc", "x<|endoftext|>y", "İstanbul é", "日本語 text", "", "''s 's'"]
    plain = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(b, "<u4").tolist() for b in tokenizer.encode(texts)] == plain


def test_exchanges_empty_a_bin_that_best_fit_leaves():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])  # 30 tokens: best fit needs no fourth bin of 10 only after exchanges
    bins = pack_lengths(lengths, 10)
    assert len(set(bins)) == 3 and max(np.bincount(bins, lengths)) == 10


def test_shards_are_even_and_keep_equal_texts_together(docs):
    rows = shard_documents(docs, 4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(made_up_documents()) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.size, r.text_crc32), set()).add(r.shard)
    assert all(len(s) == 1 for s in groups.values())


def test_granted_moves_leave_shard_sizes_alone():
    want, free = np.array([[0, 9, 0], [2, 0, 0], [4, 5, 0]]), np.array([1, 3, 0])
    grant, fillers = quotas(want, free)
    flow = grant + fillers
    assert (flow.sum(0) == flow.sum(1)).all() and (grant <= want).all() and (fillers.sum(1) <= free).all() and grant.any()


def test_edited_texts_take_their_second_half_from_the_next_document(docs):
    rows = [r for r in made_up_documents()[:-2]]
    texts = [r[1] or "" for r in sorted(rows)]
    found = {r.doc_id: r for r in fingerprint_edits(docs.where("doc_id > 0 OR bucket IS NULL").union(docs.limit(0)), ranges=5).collect()}
    for i in range(1, len(texts)):
        after = texts[i + 1] if i + 1 < len(texts) else made_up_documents()[-1][1]  # the null id comes first
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + after[:half]
        assert found[i * 3].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i * 3].fingerprint == found[i * 3].edited_fingerprint) >= (edited == texts[i])
        assert 0 <= found[i * 3].near_edited <= 1


def test_fingerprints_see_single_changes_and_short_shared_passages(spark):
    rng = random.Random(8)
    words = [f"{rng.getrandbits(40):x}" for _ in range(9000)]  # made-up texts of about 100,000 bytes
    changed = [*words[:5000], "changed", *words[5001:]]
    passage = " ".join(words[700:720])
    other = " ".join(f"{rng.getrandbits(40):x}" for _ in range(9000)) + passage
    texts = [" ".join(words), " ".join(changed), other, "ab" * 300 + passage, "short", "short"]
    found = fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranges=2).orderBy("doc_id").collect()
    assert len({r.fingerprint for r in found}) == 5

    def shared(a: str, b: str) -> int:
        known = {b[i : i + 24] for i in range(len(b) - 23)}
        return len({k for i in range(len(a) - 23) if a[i : i + 24] in known for k in range(i, i + 24)})

    for i, r in enumerate(found[:4]):
        edited = texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2]
        for near, b in ((r.near_next, texts[i + 1]), (r.near_edited, edited)):
            assert near == (shared(texts[i], b) + shared(b, texts[i])) / (len(texts[i]) + len(b))
    assert found[1].near_next > 0 and found[4].near_next == 1


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for run in (near_duplicate_groups, remove_repeated_spans, pack_documents, shard_documents, fingerprint_edits):
        assert run(none).count() == 0, run.__name__


def test_workers_hold_little_beside_their_texts():
    """Workers share an executor's memory, so their working arrays stay small however many texts arrive at once."""
    rng = np.random.default_rng(11)
    letters = rng.integers(97, 123, (12_000, 80 * 7), np.uint8)
    letters[:, 6::7] = 32  # 80 random words a text
    texts = pa.array([row.tobytes().decode() for row in letters])
    docs = pa.RecordBatch.from_pydict({"doc_id": np.arange(len(texts)), "text": texts})
    rarity = SimpleNamespace(value=np.zeros(1 << 20, np.uint16))
    tracemalloc.start()
    held = sum(len(counts) for batch in _signatures(5, 75, 4, rarity)(iter([docs])) for counts in batch["counts"].to_pylist()) // 4
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held >= len(texts)
    assert most < 60 << 20, most >> 20
