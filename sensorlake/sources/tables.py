"""Reading the feed's and the portal's landed tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import apply_job_conf


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Dataset ``name`` stored as ``<folder>/<name>.parquet``.

    Jobs read their inputs through here, so the session settings they rely on (UTC time
    zone, Parquet INT64 times, dynamic partition overwrite) are applied first.
    """
    apply_job_conf(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """A stored table by catalog name, or a Parquet file or folder by path."""
    if "/" not in source and spark.catalog.tableExists(source):
        return spark.table(source)
    return spark.read.parquet(source)
