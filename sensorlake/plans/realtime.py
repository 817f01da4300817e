"""Realtime jobs: each takes a session and the folder holding the landed tables.

``snapshot_docs`` holds landed XML snapshots and ``measuring_points`` the monthly sensor list.
Jobs that write tables return the stored table after the run.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import comparison, quality, realtime, sensors
from sensorlake.operators.conform import conform
from sensorlake.plans.history import loaded_history, published_history
from sensorlake.plans.merge import merge_table
from sensorlake.plans.snapshot_index import known_snapshots, recent_readings
from sensorlake.plans.tables import new_version_path, ordered_by, replace_table
from sensorlake.session import checkpoint_root
from sensorlake.sources.points import newest_points, point_versions, read_point_lists
from sensorlake.sources.snapshots import parse_snapshot_files, readings_with_document_time, snapshot_facts, snapshot_readings, type_readings
from sensorlake.sources.tables import read_table

log = logging.getLogger(__name__)

REALTIME_TABLE = "trafico_realtime"
POINTS_TABLE = "puntos_medida"
ENRICHED_VIEW = "v_trafico_enriquecido"
SUMMARY_VIEW = "v_trafico_resumen"
CLEAN_TABLE = "trafico_lecturas_validas"
QUARANTINE_TABLE = "trafico_cuarentena"
PUBLISHED_TABLE = "trafico_validado"
STATE_EXPORT = "estado_sensores_geojson"
LATEST_STATE_TABLE = "sensor_estado_actual"
ARCHIVE_TABLE = "trafico_archivo"


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_docs")


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every landed snapshot, plus one placeholder row (NULL ``pm_pos``) per malformed or empty file."""
    return type_readings(parse_snapshot_files(_docs(spark, folder)), placeholders=True)


def _readings(spark: SparkSession, folder: str, with_landing_time: bool = False) -> DataFrame:
    """Typed readings of every landed snapshot."""
    readings = _parsed(spark, folder).where(F.col("pm_pos").isNotNull()).drop("parsed", "n_pm")
    return readings if with_landing_time else readings.drop("modificationTime")


def _monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "monthly_files")


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "measuring_points")


def snapshot_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed snapshot parsed into typed readings."""
    return _readings(spark, folder)


def readings_enriched_job(spark: SparkSession, folder: str) -> DataFrame:
    return realtime.enrich(_readings(spark, folder), _points(spark, folder))


def minute_area_level_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return realtime.minute_summary(_readings(spark, folder))


def _over_window(spark: SparkSession, folder: str, summary: Callable[..., DataFrame], minutes: int, *tables: DataFrame) -> DataFrame:
    """``summary`` of the last ``minutes`` before the latest reading; older snapshots aren't parsed for it."""
    readings, as_of = recent_readings(spark, _docs(spark, folder), folder, minutes)
    return summary(readings, *tables, lookback_minutes=minutes, as_of=as_of)


def recent_area_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return _over_window(spark, folder, realtime.area_summary, 120)


def minute_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return _over_window(spark, folder, realtime.minute_series, 120)


def latest_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return _over_window(spark, folder, realtime.latest_readings, 30)


def top_sensor_instants_job(spark: SparkSession, folder: str) -> DataFrame:
    return _over_window(spark, folder, realtime.top_sensor_instants, 60)


def top_sensors_job(spark: SparkSession, folder: str) -> DataFrame:
    return _over_window(spark, folder, realtime.top_sensors, 60)


def recent_enriched_job(spark: SparkSession, folder: str) -> DataFrame:
    return _over_window(spark, folder, realtime.recent_enriched, 90, _points(spark, folder))


def map_markers_job(spark: SparkSession, folder: str) -> DataFrame:
    return _over_window(spark, folder, realtime.map_markers, 30)


def busiest_sensors_located_job(spark: SparkSession, folder: str) -> DataFrame:
    return _over_window(spark, folder, realtime.busiest_sensors_located, 60, _points(spark, folder))


def validation_report_from(parsed: DataFrame) -> DataFrame:
    """Four rule rows per file of a parse that keeps placeholder rows for empty or bad files."""
    rows = parsed.select("snapshot_path", "fecha_hora", "ocupacion", "nivelServicio",
                         F.col("pm_pos").isNotNull().alias("__r"))
    return quality.validation_report(rows, quality.snapshot_rules(), ["snapshot_path"], counted=F.col("__r"))


def snapshot_validation_report(files: DataFrame) -> DataFrame:
    """Four rule rows per landed file; malformed or empty files are checked with 0 rows."""
    return validation_report_from(type_readings(parse_snapshot_files(files), keep=(), placeholders=True))


def snapshot_validation_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return validation_report_from(_parsed(spark, folder))


def readings_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and quarantined readings to separate tables; return the quarantine."""
    clean, bad = quality.split_quarantine(_readings(spark, folder))
    replace_table(spark, clean, CLEAN_TABLE)
    return spark.read.parquet(replace_table(spark, bad, QUARANTINE_TABLE))


@dataclass(frozen=True)
class IngestReport:
    """The snapshot taken, its rows and latest time, and the folder that holds them; no path if none was accepted."""

    path: str | None
    rows: int
    latest: object
    version: str | None


def choose_snapshot(snapshots: DataFrame, lo: int = quality.SNAPSHOT_MIN_ROWS,
                    hi: int = quality.SNAPSHOT_MAX_ROWS) -> Row | None:
    """``modificationTime`` and ``path`` of the newest snapshot that holds lo..hi records; ``snapshots`` says what is known of each."""
    return snapshots.where(F.col("records").between(lo, hi)).agg(F.max(F.struct("modificationTime", "path"))).first()[0]


def ingest_latest_snapshot(spark: SparkSession, files: DataFrame, table: str = REALTIME_TABLE, origin: str | None = None) -> IngestReport:
    """Replace ``table`` with the newest accepted snapshot; a rejected one writes nothing.

    With ``origin``, the place that ``files`` are listed from, snapshots are looked up in the index and new ones added to it.
    """
    chosen = choose_snapshot(known_snapshots(spark, files, origin, keep=True) if origin else snapshot_facts(files))
    if chosen is None:
        log.warning("no landed snapshot holds 1 to %d records; %s left unchanged", quality.SNAPSHOT_MAX_ROWS, table)
        return IngestReport(None, 0, None, None)
    path = chosen["path"]
    readings = snapshot_readings(files.where(F.col("path") == path)).drop("snapshot_path")
    version = replace_table(spark, ordered_by(readings, "fecha_hora", 1), table)
    summary = spark.read.parquet(version).agg(F.count("*").alias("filas"), F.max("fecha_hora").alias("ts_max")).first()
    log.info("%s: %d rows from %s, latest %s", table, summary["filas"], path, summary["ts_max"])
    return IngestReport(path, summary["filas"], summary["ts_max"], version)


def ingested(spark: SparkSession, report: IngestReport) -> DataFrame:
    """The rows of an ingest, whatever other jobs do to the table meanwhile; those it left unchanged if it took no snapshot."""
    return spark.read.parquet(report.version) if report.version else spark.table(REALTIME_TABLE)


def realtime_snapshot_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingested(spark, ingest_latest_snapshot(spark, _docs(spark, folder), origin=folder))


def load_points(spark: SparkSession, points: DataFrame, table: str = POINTS_TABLE) -> str:
    """Replace the points table with the given list; an empty list is an error."""
    if points.isEmpty():
        raise ValueError("measuring-point list is empty; the previous table is kept")
    return replace_table(spark, points, table)


def points_table_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(load_points(spark, _points(spark, folder)))


def points_csv_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the points table with the newest monthly list of each feed."""
    return spark.read.parquet(load_points(spark, newest_points(read_point_lists(_monthly_files(spark, folder)))))


def point_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Since when, and until when, each sensor had its attributes."""
    return point_versions(read_point_lists(_monthly_files(spark, folder)))


def register_views(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Publish the enriched and per-minute summary views over stored readings and points; return the enriched rows."""
    enriched = realtime.enrich(readings, points)
    enriched.createOrReplaceTempView(ENRICHED_VIEW)
    realtime.minute_summary(readings).createOrReplaceTempView(SUMMARY_VIEW)
    return enriched


def demo_realtime_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the newest snapshot, load points, publish the views, show 20 enriched rows."""
    readings = ingested(spark, ingest_latest_snapshot(spark, _docs(spark, folder), origin=folder))
    points = spark.read.parquet(load_points(spark, _points(spark, folder)))
    return realtime.enriched_preview(register_views(readings, points))


def run_table(name: str) -> str:
    """A table name that no other run uses, for results that must hold this run's input alone."""
    return f"{name}_{uuid.uuid4().hex[:10]}"


def sensor_latest_state_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge every landed snapshot into the per-sensor current-state table ``table``, by default a new one."""
    table = table or run_table(LATEST_STATE_TABLE)
    incoming = sensors.sensor_latest_state(_readings(spark, folder, with_landing_time=True))
    merge_table(spark, table, incoming,
                lambda rows: sensors.pick_winners(rows, ["idelem"], ["fecha_hora"], sensors.LATEST_STATE_COLUMNS))
    return spark.table(table).select(*sensors.LATEST_STATE_COLUMNS)


def _archive_reduce(rows: DataFrame) -> DataFrame:
    winners = sensors.pick_winners(rows, ["idelem", "fecha_hora"], [], sensors.ARCHIVE_COLUMNS)
    return winners.withColumn("day", F.to_date("fecha_hora"))


def readings_archive_upsert_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge readings into archive ``table``, by default a new one, keyed by (sensor, time) and partitioned by day."""
    readings = _readings(spark, folder, with_landing_time=True)
    incoming = sensors.readings_archive(readings).withColumn("day", F.to_date("fecha_hora"))
    table = table or run_table(ARCHIVE_TABLE)
    merge_table(spark, table, incoming, _archive_reduce, partition_col="day")
    return spark.table(table).select(*sensors.ARCHIVE_COLUMNS)


def congestion_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.congestion_episodes(_readings(spark, folder))


def stale_sensor_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.stale_readings(_readings(spark, folder))


def snapshot_sensor_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _parsed(spark, folder)
    return sensors.snapshot_coverage(parsed, parsed.where(F.col("pm_pos").isNotNull()), _points(spark, folder))


def approx_distinct_sensors_per_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.approx_sensors_per_minute(_readings(spark, folder))


def subarea_flow_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.subarea_flow_quantiles(_readings(spark, folder))


def duplicate_point_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.duplicate_point_keys(_points(spark, folder))


def unmatched_sensor_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.unmatched_sensor_keys(_readings(spark, folder), read_table(spark, folder, "traffic_history"),
                                         _points(spark, folder))


def readings_conform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot readings and loaded history in one reading shape."""
    return conform(_readings(spark, folder), "snapshot").unionByName(conform(loaded_history(spark, folder), "history"))


def sensor_snapshot_presence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the share of snapshots it appears in, and when it was first and last seen."""
    return sensors.snapshot_presence(_readings(spark, folder))


def district_congestion_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """How congested each district was in each hour of the snapshots."""
    archive = _archive_reduce(sensors.readings_archive(_readings(spark, folder, with_landing_time=True)))
    return sensors.district_congestion_share(archive, _points(spark, folder))


def snapshot_document_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of a feed that may write the time only once per document."""
    return readings_with_document_time(_docs(spark, folder))


def publish_valid_snapshots(spark: SparkSession, files: DataFrame, table: str = PUBLISHED_TABLE,
                            stop_on_failure: bool = False) -> DataFrame:
    """Replace ``table`` with the readings of the snapshots that pass all quality rules; return each one's verdict.

    With ``stop_on_failure``, a failing snapshot raises an error and the table stays as it was.
    """
    checkpoint_root(spark)
    parsed = type_readings(parse_snapshot_files(files), keep=(), placeholders=True)
    verdicts = quality.snapshot_verdicts(parsed).checkpoint()
    if stop_on_failure:
        failed = [f"{r['snapshot_path']} ({', '.join(r['failed_rules'])})" for r in verdicts.where("NOT published").collect()]
        if failed:
            raise ValueError(f"snapshots fail the quality rules: {'; '.join(failed)}")
    readings = parsed.drop("parsed", "n_pm").join(verdicts.where("published"), "snapshot_path", "left_semi")
    replace_table(spark, readings, table)
    return verdicts


def validated_snapshot_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_valid_snapshots(spark, _docs(spark, folder))


def sensor_flow_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Live flows far outside what the sensor usually shows at that hour."""
    return comparison.flow_anomalies(_readings(spark, folder), loaded_history(spark, folder))


def snapshot_history_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors compared between the live feed and the published history."""
    return comparison.reconcile_flows(_readings(spark, folder), published_history(spark, folder))


def write_geojson(located: DataFrame, path: str) -> None:
    """Write one GeoJSON point feature a line, placed at ``longitud`` and ``latitud``; other columns are its properties."""
    properties = F.struct(*[c for c in located.columns if c not in ("longitud", "latitud")])
    geometry = F.struct(F.lit("Point").alias("type"), F.array("longitud", "latitud").alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), properties.alias("properties"))
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    located.select(F.to_json(feature, options)).write.text(path)


def sensor_state_geojson_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write every located sensor's latest reading as GeoJSON to ``path``, by default a new folder."""
    state = sensors.sensor_latest_state(_readings(spark, folder, with_landing_time=True)).drop("descripcion")
    points = _points(spark, folder).dropna(subset=["longitud", "latitud"])
    located = state.join(points.withColumnRenamed("id", "idelem"), "idelem").select(
        "idelem", "longitud", "latitud", F.col("descripcion").alias("desc_punto"), "distrito", "barrio", "fecha_hora",
        "intensidad", "ocupacion", "nivelServicio")
    write_geojson(located, path or new_version_path(spark, STATE_EXPORT))
    return located
