"""Upserts into keyed tables without a transactional table format.

Incoming rows are unioned with the stored rows they can affect and reduced per key. Small
tables (one row per sensor) are rewritten as a new version. Large tables are partitioned: only
the partitions that received rows are written, to a new folder, and then moved there. So a
failed merge leaves every row readable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans.tables import current_version, new_version_path, point_partitions_at, replace_table


def merge_table(spark: SparkSession, name: str, incoming: DataFrame,
                reduce: Callable[[DataFrame], DataFrame], partition_col: str | None = None) -> str:
    """Merge ``incoming`` into table ``name``; ``reduce`` keeps one winning row per key."""
    if current_version(spark, name) is None:
        return replace_table(spark, reduce(incoming), name, [partition_col] if partition_col else None)
    stored = spark.table(name)
    if partition_col is None:
        return replace_table(spark, reduce(stored.unionByName(incoming)), name)
    # The partitions a merge touches are few (days); listing them lets the scan prune the rest.
    touched = [r[0] for r in incoming.select(partition_col).distinct().collect()]
    result = reduce(stored.where(F.col(partition_col).isin(touched)).unionByName(incoming))
    path = new_version_path(spark, name)
    result.write.partitionBy(partition_col).parquet(path)
    point_partitions_at(spark, name, spark.read.schema(result.schema).parquet(path), path, [partition_col])
    return path
