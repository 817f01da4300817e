"""The corpus operators on stored tables, with production settings.

Every function takes (spark, folder), where ``folder`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import divergence, mixing, neighbours, packing, passages, quality, secrets, simhash, url_rules, vector_codes, vector_groups
from sensorlake.llm.common import read

#: Words in a shingle, and bits in which near duplicates may differ.
SHINGLE, MAX_BITS = 3, 3

RULES = (
    url_rules.Rule("allow", "com"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
)

#: What `audited_sources` returns, as DuckDB SQL over the documents table.
SOURCE_DIVERGENCE_SQL = Path(__file__).with_name("sql").joinpath("source_divergence.sql").read_text(encoding="utf-8")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document of its near-duplicate group."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), SHINGLE, MAX_BITS)
    return found.select("doc_id", simhash.to_hex("fingerprint").alias("fingerprint"), "component_id")


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in sequences of at most 4,096 tokens."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_file())


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and whether it is good enough to keep."""
    docs = read(spark, folder, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, read(spark, folder, "labels"))).select("doc_id", "quality_score", "keep")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_rules.judge_urls(read(spark, folder, "pages"), RULES)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words the mix of sources takes."""
    return mixing.plan_mix(read(spark, folder, "documents")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"), F.col("mix_shards").alias("shards"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's digest after passages that earlier documents hold are removed."""
    return passages.remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The places of secrets in each document, and how many look live."""
    found = secrets.scan_secrets(read(spark, folder, "documents"))
    names = [kind.name for kind in secrets.KINDS]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(name):
        return F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long")

    sure = F.filter("secrets", lambda s: s["kind"].isin(names))
    return found.select(
        "doc_id", *[count_of(name).alias(f"n_{name}") for name in names],
        F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's near duplicates of the same label, and whether it stands for its group."""
    return vector_groups.near_duplicate_vectors(read(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector as a code of four bytes, what it loses, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(read(spark, folder, "embeddings"))
    numbers = ",".join(str(x) for book in books for x in book.flatten().tolist())
    return coded.select("vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source lie from its language's other sources, and which terms set it apart."""
    return divergence.audit_sources(read(spark, folder, "documents"))
