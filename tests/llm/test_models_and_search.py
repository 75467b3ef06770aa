"""Trained scorers on held-out made-up texts; URL rules, vector search and mixing against plain versions."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kpiguard.llm.fingerprints import Print
from kpiguard.llm.hashing import PrefixHashes, word_hashes
from kpiguard.llm.inner_products import quantised, top_inner_products
from kpiguard.llm.licenses import find_licenses, fit_licenses
from kpiguard.llm.mixing import mix_sources, poisson_steps, source_sizes, tempered_weights
from kpiguard.llm.toxicity import _contexts, fit_toxicity, score_toxicity
from kpiguard.llm.url_rules import judge_urls


def test_url_rules_by_longest_match(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("www.a.com", "/x/y", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {
        "http://A.com/x1?q": ("a.com", "/x1", "a.com/x", "block"),
        "https://www.a.com/x/y/z#f": ("www.a.com", "/x/y/z", "www.a.com/x/y", "allow"),
        "http://ba.com/x": ("ba.com", "/x", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "a.com/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*cases, "http://ba.com/x"]], "url string, rule string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == len(cases) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in rows)


def test_top_inner_products_match_a_full_product(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 24)) * rng.exponential(size=(300, 1))
    x[7] = x[8] = x[9]
    vectors = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [math.nan] * 24), (1002, [None] * 24)]
    frame = spark.createDataFrame(vectors, "vec_id long, e array<double>").select("vec_id", quantised(F.col("e"), 64.0).alias("ints"))
    found = top_inner_products(frame, F.col("vec_id") % 10 == 0, 5, block_rows=40).collect()
    whole = np.floor(64 * x).astype(int)
    scores = whole @ whole.T
    expected = [(q, r + 1, int(c), int(scores[q, c])) for q in range(0, 300, 10) for r, c in enumerate([c for c in np.lexsort((np.arange(300), -scores[q])) if c != q][:5])]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_prefix_hashes_find_common_extensions():
    data = np.frombuffer(b"the cat sat; the cat ran", np.uint8)
    hashes = PrefixHashes(data)
    assert hashes.common_extension([0, 0, 1], [13, 1, 1]).tolist() == [8, 0, 23]


def test_long_texts_that_collide_modulo_powers_of_two_are_told_apart():
    bits = np.array([i.bit_count() & 1 for i in range(2048)], np.uint8)
    one, other = PrefixHashes(97 + bits), PrefixHashes(98 - bits)
    assert one.common_extension([0], [0], other).tolist() == [0]
    assert one.common_extension([0], [1024], other).tolist() == [1024]  # its second half is the first half of the other
    texts = ["".join(map(chr, x[:1024])) for x in (97 + bits, 98 - bits)]
    assert Print(texts[0]).hex() != Print(texts[1]).hex()


def test_common_beginnings_end_at_the_first_difference():
    text = np.frombuffer(b"abcab" * 300, np.uint8)
    for at in (0, 1, 700, 1499):
        changed = text.copy()
        changed[at] ^= 128
        assert PrefixHashes(text).common_beginning(PrefixHashes(changed)) == at
    assert PrefixHashes(text).common_beginning(PrefixHashes(text[:1000])) == 1000
    assert PrefixHashes(text).common_beginning(PrefixHashes(text[:0])) == 0


def test_inner_products_of_large_components_are_exact(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.integers(-9, 9, 6) * 10.0 ** rng.integers(0, 8) + rng.integers(0, 64, 6) / 64]) for i in range(60)]
    vectors += [(60, [1e8] * 6), (61, [2.0**24 + 1, 1.0, -(2.0**24), 0.0, 0.0, 3.0]), (62, [1e300] * 6)]
    frame = spark.createDataFrame(vectors, "vec_id long, e array<double>").select("vec_id", quantised(F.col("e"), 64.0).alias("ints"))
    ints = {i: row for i, row in frame.collect()}
    assert ints[60] == [6_400_000_000] * 6
    found = top_inner_products(frame, F.col("vec_id") % 4 == 0, 5, block_rows=16).collect()
    limit = 2**63 - 1
    wanted = []
    for q in range(0, 63, 4):
        scores = [(-max(-limit, min(limit, sum(a * b for a, b in zip(ints[q], ints[c], strict=True)))), c) for c in ints if c != q]
        wanted += [(q, rank, c, -score) for rank, (score, c) in enumerate(sorted(scores)[:5], 1)]
    assert sorted(map(tuple, found)) == wanted


def test_poisson_steps_have_the_right_mean():
    for mean in (0.01, 1.0, 7.5, 2000.0):
        assert abs((1 - poisson_steps(mean)).sum() - mean) < 1e-3 * max(1, mean)


def test_mixing_reaches_the_target_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("x" * 9).alias("text"), F.when(F.col("id") % 6 > 0, "big").alias("source"), F.lit(1).alias("_copies"))
    sizes = source_sizes(docs)
    mixed = mix_sources(docs, sizes, tempered_weights(sizes, 0.0))
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 3000) < 250 for n in counts.values()) and len(counts) == 2


def test_toxicity_on_held_out_made_up_texts(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(1200):
        text = rng.choices(words, k=rng.randint(5, 60))
        if i % 5 == 0:
            text[rng.randrange(len(text))] = rng.choice(["vile", "nasty"])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (5000, None, 0), (None, "", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 900] + [(1, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs.drop("score"), fit_toxicity(docs, labels)).collect()}
    right = [(scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[900:]]
    assert sum(right) >= 0.97 * len(right) and 0 <= scores[5000] < 0.3 and len(scores) == 1202


def test_toxic_words_keep_apart_from_words_with_similar_hashes(spark):
    names = [f"x{i}" for i in range(6000)]
    data = " ".join(names).encode()
    low = (word_hashes(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0] % np.uint64(1 << 19)).tolist()
    seen: dict = {}
    pairs = [(names[seen[h]], n) for n, h in zip(names, low, strict=True) if seen.setdefault(h, names.index(n)) != names.index(n)][:12]
    assert len(pairs) == 12
    rng = random.Random(4)
    rows = []  # made-up texts: the first word of a pair marks toxic ones, the second is an ordinary word
    for i in range(2400):
        text = rng.choices([f"w{k}" for k in range(300)], k=20)
        text[rng.randrange(20)] = rng.choice(pairs)[i % 4 > 0]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 2000").drop("text"))
    found = score_toxicity(docs.where("doc_id >= 2000"), model).collect()
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in found) >= 0.97 * len(found)


def test_license_notices_are_found_and_other_lines_are_not(spark):
    rng = random.Random(2)
    words = ["river", "stone", "under", "the", "version", "work", "of", "software", "and", "green", "house"]
    plain = [(i, "\n".join(" ".join(rng.choices(words, k=9)) for _ in range(5))) for i in range(200)]
    # Made-up documents around notices that the classifier has to recognise.
    notices = {900: ("Released under the MIT license.", "MIT"), 901: ("licensed under the Apache License, version 2.0", "Apache")}
    docs = spark.createDataFrame(plain + [(i, f"{plain[i - 900][1]}\n{t}") for i, (t, _) in notices.items()] + [(999, None), (998, "")], "doc_id long, text string")
    found = find_licenses(docs, fit_licenses(docs)).collect()
    assert {(r.doc_id, r.family, r.paragraph) for r in found} == {(i, f, 5) for i, (_, f) in notices.items()}


def test_wrapped_notices_and_further_families_are_found(spark):
    rng = random.Random(6)
    words = ["river", "stone", "under", "the", "version", "work", "of", "software", "and", "green", "house"]
    plain = [(i, "\n".join(" ".join(rng.choices(words, k=9)) for _ in range(5))) for i in range(200)]
    # Made-up documents around notices that are wrapped as in source files.
    notices = [
        ("GPL", " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by"),
        ("LGPL", "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General\n# Public License"),
        ("AGPL", "Licensed under the AGPL version 3"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that"),
        ("EPL", "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0"),
        ("Unlicense", "This is free and unencumbered software\nreleased into the public domain."),
        ("MIT", "Released under the MIT License."),
    ]
    docs = spark.createDataFrame(plain + [(900 + i, f"green house\n\n{t}\n\nriver") for i, (_, t) in enumerate(notices)], "doc_id long, text string")
    found = find_licenses(docs, fit_licenses(docs)).collect()
    assert sorted((r.doc_id, r.family, r.paragraph, r.text) for r in found) == [(900 + i, f, 2, t) for i, (f, t) in enumerate(notices)]


def test_toxicity_workers_hold_little_beside_their_texts():
    """Workers share an executor's memory, so their working arrays stay small however many texts arrive at once."""
    letters = np.random.default_rng(12).integers(97, 123, (8_000, 80 * 7), np.uint8)
    letters[:, 6::7] = 32  # 80 random words a text
    texts = pa.array([row.tobytes().decode() for row in letters])
    docs = pa.RecordBatch.from_pydict({"text": texts, "toxic": np.zeros(len(texts), np.int32)})
    tracemalloc.start()
    found = sum(batch.num_rows for batch in _contexts(iter([docs])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 80 * len(texts)
    assert most < 40 << 20, most >> 20
