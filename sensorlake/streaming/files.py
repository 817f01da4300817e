"""Landed CSV and ZIP files converted to Parquet as they arrive.

Each micro-batch converts its files exactly as the batch converter does and writes the
outcome rows as its own part of the outcome table, so a replayed batch
replaces its rows instead of adding them. Datasets of a batch go to their own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.conversion import convert_sources
from sensorlake.session import lake_root
from sensorlake.sources.files import csv_sources
from sensorlake.sources.snapshots import FILE_LISTING_SCHEMA
from sensorlake.streaming.batches import PART, append_batch
from sensorlake.streaming.snapshots import _start

CONVERSION_TABLE = "conversiones_csv"


def conversion_stream(spark: SparkSession, files: DataFrame, checkpoint: str, out_dir: str,
                      table: str = CONVERSION_TABLE) -> StreamingQuery:
    """Convert every landing CSV or ZIP file and append its outcome rows to ``table``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        wanted = batch.where(F.lower("path").endswith(".csv") | F.lower("path").endswith(".zip"))
        outcomes = convert_sources(spark, csv_sources(wanted), f"{out_dir}/batch={batch_id}").drop("dataset_path")
        append_batch(spark, outcomes, table, batch_id, checkpoint)

    return _start(files, handle, checkpoint, "file_conversion")


def conversion_outcomes(spark: SparkSession, table: str = CONVERSION_TABLE) -> DataFrame:
    return spark.table(table).drop(*PART)


def landed_data_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV and ZIP files landing under ``folder`` as a stream."""
    reader = spark.readStream.format("binaryFile").schema(FILE_LISTING_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def default_out_dir(spark: SparkSession) -> str:
    return f"{lake_root(spark)}/parquet_stream"
