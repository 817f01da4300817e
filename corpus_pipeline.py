"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. Every stage but the last returns the columns of
the documents table; its result is written and read again before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm import mixing, packing, quality, secrets, simhash
from sensorlake.llm.common import read, remove_written, written
from sensorlake.llm.queries import MAX_BITS, SHINGLE, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return quality.keep_good(docs, quality.fit_quality(docs, read(spark, folder, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_first(docs, SHINGLE, MAX_BITS)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, live-looking secrets overwritten."""
    return secrets.mask_live(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``.

    Null texts are empty ones, null sources one source. Repeated rows are near duplicates, so one stays. An
    empty table gives no sequences. Of the copies between stages only the last stays, as the result reads it.
    """
    docs, before = read(spark, sf_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        docs, folder = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before:
            remove_written(spark, before)
        before = folder
    return STAGES[-1][1](spark, docs, sf_dir)
