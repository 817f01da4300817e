"""What is known of each landed snapshot: its number of records and the times of its readings.

The ingest keeps this index in the warehouse. Jobs over a trailing window hold it against the
listing of landed files, parse only files that it lacks, and then read only the snapshots that
can hold a reading of the window. A file that changes gets a new time or length, and with it a
new entry.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.conversion import saved
from sensorlake.session import lake_root
from sensorlake.sources.files import arrow_uri
from sensorlake.sources.snapshots import snapshot_facts, snapshot_readings

INDEX_NAME = "indice_snapshots"
FILE = ["path", "modificationTime", "length"]
SCHEMA = "origin string, path string, modificationTime timestamp, length long, records int, first_time timestamp, last_time timestamp"


def _stored(spark: SparkSession, origin: str) -> DataFrame | None:
    """Entries kept for the files of ``origin``, once each."""
    folder = f"{lake_root(spark)}/{INDEX_NAME}"
    fs, path = pafs.FileSystem.from_uri(arrow_uri(folder))
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        return None
    kept = spark.read.schema(SCHEMA).parquet(f"{folder}/*")
    return kept.where(F.col("origin") == origin).drop("origin").distinct()


def _new_and_known(spark: SparkSession, files: DataFrame, origin: str) -> tuple[DataFrame, DataFrame | None]:
    """Entries worked out now for the files that the index lacks, and those it has for the others."""
    listing = files.select("path", F.col("modificationTime").cast("timestamp"), "length")
    stored = _stored(spark, origin)
    if stored is None:
        return saved(snapshot_facts(files), "snapshots"), None
    known = saved(stored.join(listing, FILE, "left_semi"), "snapshots")
    lacking = files.withColumn("modificationTime", F.col("modificationTime").cast("timestamp")).join(known, FILE, "left_anti")
    return saved(snapshot_facts(lacking), "snapshots"), known


def known_snapshots(spark: SparkSession, files: DataFrame, origin: str, keep: bool = False) -> DataFrame:
    """``path``, ``modificationTime``, ``length``, ``records`` (NULL if unreadable), ``first_time`` and ``last_time`` of every file.

    ``origin`` names the place that the files are listed from. With ``keep`` new entries are added to the index.
    """
    new, known = _new_and_known(spark, files, origin)
    if keep and not new.isEmpty():
        # Each addition has a folder of its own, so that jobs which run side by side don't disturb each other.
        new.select(F.lit(origin).alias("origin"), "*").write.parquet(f"{lake_root(spark)}/{INDEX_NAME}/{uuid.uuid4().hex}")
    return new if known is None else new.unionByName(known)


def recent_readings(spark: SparkSession, files: DataFrame, origin: str, lookback_minutes: int) -> tuple[DataFrame, Column]:
    """The readings of all snapshots that reach into the trailing window, and the latest reading time of all files."""
    found = known_snapshots(spark, files, origin)
    as_of = found.select(F.max("last_time")).scalar()
    window = F.make_dt_interval(mins=F.lit(lookback_minutes))
    wanted = saved(found.where(F.col("last_time") >= as_of - window).select("path"), "recent")
    return snapshot_readings(files.join(wanted, "path", "left_semi")), as_of
