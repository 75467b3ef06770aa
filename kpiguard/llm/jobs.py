"""Ready-to-run corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiguard.llm.fingerprints import fingerprint_edits
from kpiguard.llm.inner_products import quantised, top_inner_products
from kpiguard.llm.licenses import find_licenses, fit_licenses
from kpiguard.llm.mixing import mix_sources, source_sizes, tempered_weights
from kpiguard.llm.near_duplicates import near_duplicate_groups
from kpiguard.llm.packing import pack_documents
from kpiguard.llm.quality import fit_quality, judge_quality
from kpiguard.llm.repeated_spans import remove_repeated_spans
from kpiguard.llm.sharding import shard_documents
from kpiguard.llm.toxicity import fit_toxicity, fold, score_toxicity
from kpiguard.llm.url_rules import judge_urls

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

TOXIC_SCORE = 0.3
HELD_OUT_FOLD = 2


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by the URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _read(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings closest to every twentieth embedding, by integer inner product."""
    vectors = _read(spark, tables_dir, "embeddings").select("vec_id", quantised(F.col("embedding"), 64.0).alias("ints"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20)


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents before and after overwriting their second half."""
    return fingerprint_edits(_read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents' token pieces in training sequences of 4096 tokens."""
    return pack_documents(_read(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, equal texts together."""
    return shard_documents(_read(spark, tables_dir, "documents")).withColumns(
        {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    )


def balanced_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated until each source weighs the square root of its size, in random order."""
    docs = _read(spark, tables_dir, "documents")
    sizes = source_sizes(docs)
    return mix_sources(docs, sizes, tempered_weights(sizes, 0.5))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from labels outside the held-out fold."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _read(spark, tables_dir, "labels"), HELD_OUT_FOLD)
    return score_toxicity(docs, model).select(
        "doc_id", (F.coalesce(fold("doc_id"), F.lit(-1)) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by five-word shingles with a similarity of 0.75 or more."""
    return near_duplicate_groups(_read(spark, tables_dir, "documents"))


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in 200-byte strings that occur more than once, and a digest of the rest."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of the documents that names a licence, with the licence's family."""
    docs = _read(spark, tables_dir, "documents")
    return find_licenses(docs, fit_licenses(docs))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep, by counts and by how much they read like documents labelled good."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    trusted = _read(spark, tables_dir, "labels").where("quality = 1")
    return judge_quality(docs, fit_quality(docs, trusted))
