"""Turn raw documents into packed training sequences.

STAGES names the steps in order. Each takes (spark, docs, tables_dir) and returns the
documents that go on, with the columns of documents; the last one returns the token
pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiguard.llm.jobs import HELD_OUT_FOLD, TOXIC_SCORE
from kpiguard.llm.mixing import mix_sources, source_sizes, tempered_weights
from kpiguard.llm.near_duplicates import keep_one_of_each
from kpiguard.llm.packing import pack_documents
from kpiguard.llm.repeated_spans import remove_repeated_spans
from kpiguard.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), HELD_OUT_FOLD)
    return score_toxicity(docs, model).where(F.col("score") < TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur more than once."""
    cut = remove_repeated_spans(docs, as_text=True)
    changed = F.col("n_removed") > 0
    return cut.withColumns({
        "text": F.when(changed, F.col("kept")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.length("kept")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType),
    }).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated until each source weighs the square root of its size, in random order."""
    sizes = source_sizes(docs)
    return mix_sources(docs, sizes, tempered_weights(sizes, 0.5))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their ids and places in sequences of 4096 tokens."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what each stage returns is kept in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, tables_dir).checkpoint()
    return STAGES[-1][1](spark, docs, tables_dir)
