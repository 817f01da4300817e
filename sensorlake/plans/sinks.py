"""Writing results: Parquet and CSV exports with output checks, and time-clustered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans.tables import check_written, ordered_by


def export_parquet(spark: SparkSession, df: DataFrame, path: str) -> int:
    """Write ``df`` as Snappy Parquet (no index column) and fail if the output is missing or empty."""
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return check_written(spark, path)


def export_csv(spark: SparkSession, df: DataFrame, path: str, null_value: str = "") -> int:
    """Write ``df`` as headed UTF-8 CSV (no row names) and fail if the output is missing or empty.

    ``path`` becomes a folder with one file per partition; those of a sorted ``df`` are in its order.
    """
    (df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8")
     .option("escape", '"').option("nullValue", null_value).csv(path))
    n = spark.read.option("header", True).option("multiLine", True).csv(path).count()
    if n == 0:
        raise RuntimeError(f"output {path} is empty")
    return n


def write_clustered(df: DataFrame, path: str, time_col: str, partitions: int | None = None) -> None:
    """Store rows range-partitioned and sorted by time, NULLs last, so range reads skip row groups."""
    ordered_by(df, time_col, partitions).write.mode("errorifexists").parquet(path)


def load_summary(df: DataFrame, time_col: str) -> DataFrame:
    """Row count and earliest and latest time: ``filas, ts_min, ts_max``."""
    return df.agg(F.count("*").alias("filas"), F.min(time_col).alias("ts_min"), F.max(time_col).alias("ts_max"))
