"""The corpus stages on documents with columns named like helpers, odd rows, and without labels."""

from __future__ import annotations

import corpus_pipeline
from kpiguard.llm.near_duplicates import keep_one_of_each
from kpiguard.llm.repeated_spans import remove_repeated_spans

CLASHING = ["owner", "found", "cuts", "copied", "_key", "_place", "component_id", "node", "bucket"]
PASSAGE = " ".join(f"shared{i}" for i in range(40))
TEXTS = {1: "a " + PASSAGE, 2: "b " + PASSAGE, 3: "short", 4: "", 5: None, None: "no id"}


def documents(spark):
    rows = [(i, t, *[f"{c} {i}" for c in CLASHING]) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING))


def test_clashing_columns_keep_their_values(spark):
    docs = documents(spark)
    cut = remove_repeated_spans(docs, as_text=True).collect()
    assert {r.doc_id: r.kept for r in cut} == {**TEXTS, 1: "a", 2: "b", 5: ""}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4, 5, None}
    for r in [*cut, *kept.collect()]:
        assert [r[c] for c in CLASHING] == [f"{c} {r.doc_id}" for c in CLASHING]


def test_the_toxicity_stage_drops_nothing_without_labels(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(spark)
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == len(TEXTS)
