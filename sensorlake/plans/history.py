"""History jobs over ``traffic_history`` (and ``measuring_points`` for district views).

The loaded history lives in one Parquet table partitioned by ``year`` and ``month``. A load
writes its months to a new folder and then moves only their partitions there, so queries
that read the old files go on undisturbed. Rows are range-partitioned and sorted by ``ts`` (NULLs last) so that
time-range reads skip row groups through Parquet statistics.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import history as H
from sensorlake.plans.sinks import export_csv, export_parquet
from sensorlake.plans.tables import new_version_path, point_partitions_at, point_table_at
from sensorlake.session import checkpoint_root
from sensorlake.sources.files import first_csv_errors
from sensorlake.sources.history import month_file_name, read_month_zips, with_load_columns
from sensorlake.sources.tables import read_table

log = logging.getLogger(__name__)

HISTORY_TABLE = "trafico_historico"
PUBLISHED_TABLE = "trafico_historico_publicado"
EXPORT_NAME = "resumen_diario"


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "traffic_history")


def loaded_history(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with parsed time and file month."""
    return with_load_columns(_history(spark, folder))


def write_history(spark: SparkSession, loaded: DataFrame, partitions: int | None = None,
                  replace_all: bool = False, table: str = HISTORY_TABLE) -> str:
    """Write loaded rows to a new folder and make them their (year, month) partitions of ``table``, replacing only those.

    With ``replace_all``, as in a backfill, they become the whole table. A failed write leaves
    the old table readable. Returns the folder, which holds the loaded rows alone.

    Range partitioning on (year, month, ts) gives every task a contiguous time range, so
    a month larger than one task is split across several and the files of a partition do
    not overlap in time; rows without a time are spread by their hash. Without an explicit
    count, adaptive execution sizes the ranges.
    """
    ts_key = F.asc_nulls_last("ts")
    keys = ("year", "month", ts_key, F.xxhash64(*loaded.columns))
    ranged = loaded.repartitionByRange(partitions, *keys) if partitions else loaded.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions("year", "month", ts_key)
    path = new_version_path(spark, table)
    ordered.write.option("compression", "snappy").partitionBy("year", "month").parquet(path)
    if replace_all:
        point_table_at(spark, table, path)
    else:
        point_partitions_at(spark, table, written_history(spark, loaded, path), path, ["year", "month"])
    return path


def written_history(spark: SparkSession, loaded: DataFrame, path: str) -> DataFrame:
    """What ``write_history`` wrote of ``loaded`` to ``path``, which may be nothing."""
    return spark.read.schema(loaded.schema).parquet(path)


def history_load_all_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: every monthly file into its own partition; the table holds nothing else."""
    return spark.read.parquet(write_history(spark, loaded_history(spark, folder), replace_all=True))


def load_month(spark: SparkSession, history: DataFrame, year: int, month: int) -> DataFrame:
    """Load one monthly file into its partition, report filas, ts_min and ts_max, and return the partition."""
    rows = with_load_columns(history.where(F.col("zip_name") == month_file_name(year, month)))
    if rows.isEmpty():
        raise ValueError(f"no rows for {month_file_name(year, month)}")
    part = spark.read.parquet(write_history(spark, rows))
    report_months(part)
    return part


def _month_zips(files: DataFrame) -> DataFrame:
    """The landed files called ``MM-YYYY.zip``."""
    return files.where(F.col("path").rlike(r"(^|/)(0[1-9]|1[0-2])-[0-9]{4}\.zip$"))


def published_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every published monthly ZIP with parsed time and file month."""
    return with_load_columns(read_month_zips(_month_zips(read_table(spark, folder, "monthly_files"))))


def write_month_zips(spark: SparkSession, files: DataFrame, table: str = PUBLISHED_TABLE) -> DataFrame:
    """Load landed ``MM-YYYY.zip`` files into ``table``, replacing only their months, and return the rows loaded.

    ZIPs that can't be read or hold no CSV are reported and give no rows.
    """
    zips = _month_zips(files)
    for bad in first_csv_errors(zips).toLocalIterator():
        log.warning("%s: %s; no rows loaded", bad["path"], bad["error"])
    loaded = with_load_columns(read_month_zips(zips))
    return written_history(spark, loaded, write_history(spark, loaded, table=table))


def report_months(loaded: DataFrame) -> DataFrame:
    """Report ``year``, ``month``, ``filas``, ``ts_min`` and ``ts_max`` of each month in ``loaded``."""
    report = loaded.groupBy("year", "month").agg(
        F.count("*").alias("filas"), F.min("ts").alias("ts_min"), F.max("ts").alias("ts_max"))
    for month in report.toLocalIterator():
        log.info("%s", month.asDict())
    return report


def load_month_zips(spark: SparkSession, files: DataFrame, table: str = PUBLISHED_TABLE) -> DataFrame:
    """``write_month_zips``, returning what ``report_months`` says of the months loaded."""
    return report_months(write_month_zips(spark, files, table))


def history_zip_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every published monthly ZIP into its partition of the table of published history."""
    loaded = write_month_zips(spark, read_table(spark, folder, "monthly_files"))
    report_months(loaded)
    return loaded


def latest_month(history: DataFrame) -> tuple[int, int]:
    """(year, month) of the most recent monthly file present."""
    loaded = with_load_columns(history.select(*history.columns))
    row = loaded.agg(F.max(F.struct("year", "month")).alias("m")).first()["m"]
    return row["year"], row["month"]


def history_month_load_job(spark: SparkSession, folder: str, year: int | None = None,
                           month: int | None = None) -> DataFrame:
    history = _history(spark, folder)
    if year is None or month is None:
        year, month = latest_month(history)
    return load_month(spark, history, year, month)


def history_load_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.load_summary(loaded_history(spark, folder))


def ordered_summary(spark: SparkSession, history: DataFrame) -> DataFrame:
    """The per-(fecha, sensor) means, newest first, sorted once for all who write or read them."""
    checkpoint_root(spark)
    return H.export_summary(history).checkpoint()


def export_history_summary(spark: SparkSession, summary: DataFrame, out_dir: str | None = None) -> dict:
    """Write ``summary`` in its order as Parquet and headed CSV; fail on empty output."""
    base = out_dir or new_version_path(spark, EXPORT_NAME)
    paths = {kind: f"{base}/{EXPORT_NAME}.{kind}" for kind in ("parquet", "csv")}
    export_parquet(spark, summary, paths["parquet"])
    export_csv(spark, summary, paths["csv"], null_value="NA")
    return paths


def history_export_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    summary = ordered_summary(spark, _history(spark, folder))
    export_history_summary(spark, summary)
    return summary


def history_daily_sensor_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.daily_sensor_summary(loaded_history(spark, folder))


def history_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.quality_report(loaded_history(spark, folder))


def history_duplicate_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.duplicate_intervals(loaded_history(spark, folder))


def history_coverage_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.coverage_gaps(loaded_history(spark, folder))


def history_rolling_hour_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.rolling_hour_flow(loaded_history(spark, folder))


def history_hour_of_day_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.hour_of_day_profile(loaded_history(spark, folder))


def history_month_over_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.month_over_month(loaded_history(spark, folder))


def history_flow_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.flow_quantiles(_history(spark, folder))


def history_distinct_sensors_per_day_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.distinct_sensors_per_day(loaded_history(spark, folder))


def district_hourly_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.district_hourly_flow(loaded_history(spark, folder), read_table(spark, folder, "measuring_points"))


def top_sensors_per_district_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.top_sensors_per_district(_history(spark, folder), read_table(spark, folder, "measuring_points"))


def history_error_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and month, the share of history rows the feed flagged as faulty."""
    return H.error_rate(loaded_history(spark, folder))


def history_regular_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """A gapless quarter-hour series for every sensor, short gaps filled."""
    return H.regular_series(loaded_history(spark, folder))
