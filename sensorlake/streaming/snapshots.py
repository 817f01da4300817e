"""Realtime jobs kept up to date as snapshot files land.

Each job reads landed files as a stream (``spark.readStream.format("binaryFile")``, files in
modification-time order, progress kept in the checkpoint so that a restarted query never
handles a file twice or skips one) and writes through ``foreachBatch``. Every sink is
idempotent for a replayed micro-batch: tables are replaced by winners of a total order, and
per-batch outputs replace their own part of the table.

Running summaries store each batch's sums and counts and add them up on read. So they keep no
state and count readings however late their file lands.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import quality, sensors
from sensorlake.plans import realtime as rt
from sensorlake.plans.merge import merge_table
from sensorlake.plans.tables import move_version, new_version_path, point_table_at
from sensorlake.sources.snapshots import FILE_LISTING_SCHEMA, snapshot_facts, snapshot_readings
from sensorlake.streaming.batches import PART, append_batch

log = logging.getLogger(__name__)

VALIDATION_TABLE = "validacion_snapshots"
MINUTE_SUMMARY_TABLE = "trafico_resumen_minuto"
SLIDING_TABLE = "sensores_ventana_hora"
CONGESTED_TABLE = "lecturas_congestion"


def landed_file_stream(spark: SparkSession, folder: str, glob: str = "*.xml",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing under ``folder`` as a stream in the binary-file-listing shape.

    Spark's file sources pass over files of zero bytes. Where those must be reported too, let the
    landing job store listings and stream them with :func:`listing_stream`.
    """
    reader = (spark.readStream.format("binaryFile").schema(FILE_LISTING_SCHEMA).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files as a stream, taken from the Parquet listings (path, time, length, content) that land in ``folder``."""
    reader = spark.readStream.schema(FILE_LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything present, then return it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    return run_available(stream.writeStream.queryName(name)
                         .option("checkpointLocation", checkpoint).foreachBatch(handler)
                         .trigger(availableNow=True).start())


# --- table refresh -----------------------------------------------------------------------

def refresh_stream(spark: SparkSession, files: DataFrame, checkpoint: str,
                   table: str = rt.REALTIME_TABLE) -> StreamingQuery:
    """Replace ``table`` with each accepted snapshot as it lands (by landing time, then path).

    The snapshots of a micro-batch are parsed and written together, one folder each; then the
    table moves through them in order. The (landing time, path) of the one it holds is stream
    state, kept beside the checkpoint, so a late-landing older file never replaces a newer one.
    """
    marker_path = f"{checkpoint.rstrip('/')}/current_snapshot"

    def current():
        try:
            return spark.read.parquet(marker_path).agg(F.max(F.struct("modificationTime", "path"))).first()[0]
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # no snapshot accepted yet

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = snapshot_facts(batch).where(F.col("records").between(quality.SNAPSHOT_MIN_ROWS, quality.SNAPSHOT_MAX_ROWS))
        held, places = current(), ["modificationTime", "path"]
        newer = [row for row in good.select(*places).orderBy(*places).collect() if held is None or row > held]
        if not newer:
            return
        turns = spark.createDataFrame([(row["path"], n) for n, row in enumerate(newer)], "snapshot_path string, turn int")
        readings = snapshot_readings(batch.where(F.col("path").isin([row["path"] for row in newer]))).join(turns, "snapshot_path").drop("snapshot_path")
        versions = new_version_path(spark, table)
        readings.repartition("turn").sortWithinPartitions("turn", F.asc_nulls_last("fecha_hora")).write.partitionBy("turn").parquet(versions)
        version = point_table_at(spark, table, f"{versions}/turn=0")
        for turn in range(1, len(newer)):
            move_version(spark, version, f"{versions}/turn={turn}")
        log.info("batch %d: %s went through %d snapshots and now holds %s", batch_id, table, len(newer), newer[-1]["path"])
        (spark.createDataFrame(newer[-1:], "modificationTime timestamp, path string")
         .write.mode("append").parquet(marker_path))

    return _start(files, handle, checkpoint, "snapshot_refresh")


# --- validation --------------------------------------------------------------------------

def validation_stream(spark: SparkSession, files: DataFrame, checkpoint: str,
                      table: str = VALIDATION_TABLE) -> StreamingQuery:
    """Append the four rule rows of every landing snapshot to ``table``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(spark, rt.snapshot_validation_report(batch), table, batch_id, checkpoint)

    return _start(files, handle, checkpoint, "snapshot_validation")


def validation_results(spark: SparkSession, table: str = VALIDATION_TABLE) -> DataFrame:
    """The rule rows of every snapshot so far."""
    return spark.table(table).drop(*PART)


# --- current state -----------------------------------------------------------------------

def latest_state_stream(spark: SparkSession, files: DataFrame, checkpoint: str,
                        table: str = rt.LATEST_STATE_TABLE) -> StreamingQuery:
    """Upsert each landing snapshot into the per-sensor current-state table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = sensors.sensor_latest_state(snapshot_readings(batch, with_landing_time=True))
        merge_table(spark, table, incoming,
                    lambda rows: sensors.pick_winners(rows, ["idelem"], ["fecha_hora"], sensors.LATEST_STATE_COLUMNS))

    return _start(files, handle, checkpoint, "sensor_latest_upsert")


# --- running summaries -------------------------------------------------------------------

def _summary_stream(spark: SparkSession, files: DataFrame, checkpoint: str, table: str, name: str,
                    summarise: Callable[[DataFrame], DataFrame], keys: list[str]) -> StreamingQuery:
    """Append a summary of each micro-batch's readings to ``table``, which is added up per ``keys`` when batches merge."""
    def merge(rows: DataFrame) -> DataFrame:
        totals = [(F.max if c == "mx" else F.sum)(c).alias(c) for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(*totals).select(*rows.columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(spark, summarise(snapshot_readings(batch)), table, batch_id, checkpoint, merge)

    return _start(files, handle, checkpoint, name)


def minute_summary_stream(spark: SparkSession, files: DataFrame, checkpoint: str,
                          table: str = MINUTE_SUMMARY_TABLE) -> StreamingQuery:
    """Per batch, the sums and counts of each (minute, subarea, service level)."""
    def sums(readings: DataFrame) -> DataFrame:
        return (readings.where(F.col("fecha_hora").isNotNull())
                .groupBy(F.date_trunc("minute", "fecha_hora").alias("minuto"), "subarea", "nivelServicio")
                .agg(F.sum("intensidad").alias("s_i"), F.count("intensidad").alias("n_i"),
                     F.sum("ocupacion").alias("s_o"), F.count("ocupacion").alias("n_o")))

    return _summary_stream(spark, files, checkpoint, table, "minute_summary", sums, ["minuto", "subarea", "nivelServicio"])


def minute_summary_table(spark: SparkSession, table: str = MINUTE_SUMMARY_TABLE) -> DataFrame:
    """Means per (minute, subarea, service level) over all batches so far."""
    return spark.table(table).groupBy("minuto", "subarea", "nivelServicio").agg(
        F.try_divide(F.sum("s_i"), F.sum("n_i")).alias("intensidad_media"),
        F.try_divide(F.sum("s_o"), F.sum("n_o")).alias("ocupacion_media"))


def sliding_sensor_stream(spark: SparkSession, files: DataFrame, checkpoint: str, table: str = SLIDING_TABLE,
                          slide_minutes: int = 5) -> StreamingQuery:
    """Per batch, each sensor's flow sum and count in every slot of ``slide_minutes``."""
    def sums(readings: DataFrame) -> DataFrame:
        slot = F.window("fecha_hora", f"{slide_minutes} minutes").start
        return (readings.where(F.col("fecha_hora").isNotNull() & F.col("idelem").isNotNull())
                .groupBy(slot.alias("slot"), "idelem")
                .agg(F.sum("intensidad").alias("s_i"), F.count("intensidad").alias("n_i")))

    return _summary_stream(spark, files, checkpoint, table, "sliding_top_sensors", sums, ["slot", "idelem"])


def sliding_top_sensors(spark: SparkSession, table: str = SLIDING_TABLE, n: int = 15, window_minutes: int = 60,
                        slide_minutes: int = 5) -> DataFrame:
    """Top n sensors by mean flow in every window that holds a reading.

    ``slide_minutes`` is that of the stream, and ``window_minutes`` a multiple of it.
    """
    minutes = lambda count: F.make_dt_interval(mins=F.lit(count))
    slots = spark.table(table).groupBy("slot", "idelem").agg(F.sum("s_i").alias("s_i"), F.sum("n_i").alias("n_i"))
    starts = F.sequence(F.col("slot") - minutes(window_minutes - slide_minutes), F.col("slot"), minutes(slide_minutes))
    means = (slots.withColumn("window_start", F.explode(starts)).groupBy("window_start", "idelem")
             .agg(F.try_divide(F.sum("s_i"), F.sum("n_i")).alias("imedia")))
    best = Window.partitionBy("window_start").orderBy(F.desc_nulls_last("imedia"), F.asc("idelem"))
    return (means.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("window_start", (F.col("window_start") + minutes(window_minutes)).alias("window_end"),
                    F.col("rank").cast("int"), "idelem", "imedia"))


def congestion_stream(spark: SparkSession, files: DataFrame, checkpoint: str, table: str = CONGESTED_TABLE,
                      min_level: float = 2) -> StreamingQuery:
    """Per batch, its congested readings counted per sensor and instant."""
    return _summary_stream(spark, files, checkpoint, table, "congestion_episodes",
                           lambda readings: sensors.congested_points(readings, min_level), ["idelem", "fecha_hora"])


def congestion_episodes_table(spark: SparkSession, table: str = CONGESTED_TABLE, gap_minutes: int = 10) -> DataFrame:
    """Episodes over every congested reading stored so far."""
    points = spark.table(table).groupBy("idelem", "fecha_hora").agg(F.sum("n").alias("n"), F.max("mx").alias("mx"))
    return sensors.episodes_from_points(points, gap_minutes)
