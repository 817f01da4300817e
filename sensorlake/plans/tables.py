"""Named tables kept as Parquet folders under the session's warehouse.

The name that readers use is a view over the table's current version. Replacing a table writes a
complete new version to a fresh folder first and then switches the view in one step. So readers
always find the table, a failed or rejected write leaves the previous version in place, and queries
already running keep reading the version they started on.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import lake_root


# Jobs that threads of one session start together switch tables one after another.
_SWITCHING = threading.RLock()


def new_version_path(spark: SparkSession, name: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{lake_root(spark)}/{name}/v{stamp}-{uuid.uuid4().hex[:8]}"


def check_written(spark: SparkSession, path: str) -> int:
    """Fail when a written Parquet output is missing or holds no rows; return its row count."""
    try:
        n = spark.read.parquet(path).count()
    except Exception as exc:  # missing folder or no readable files
        raise RuntimeError(f"output {path} is missing: {exc}") from exc
    if n == 0:
        raise RuntimeError(f"output {path} is empty")
    return n


def current_version(spark: SparkSession, name: str) -> str | None:
    """The catalog table that view ``name`` shows, or None if there is no such view."""
    if not spark.catalog.tableExists(name) or spark.catalog.getTable(name).tableType != "VIEW":
        return None
    found = spark.sql(f"SHOW TBLPROPERTIES {name}").where("key = 'version'").first()
    return found["value"] if found else None


def publish_version(spark: SparkSession, name: str, version: str) -> None:
    """Let ``name`` show catalog table ``version`` from now on."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")  # from before tables had versions; its files stay
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('version' = '{version}') AS SELECT * FROM {version}")


def new_version_name(name: str) -> str:
    """A name for the next version of ``name``; later ones sort after earlier ones."""
    return f"{name}__{time.time_ns():020d}_{uuid.uuid4().hex[:6]}"


def point_table_at(spark: SparkSession, name: str, path: str) -> str:
    """Make the Parquet files under ``path`` the current version of table ``name``, and return the version's name."""
    with _SWITCHING:
        version = new_version_name(name)
        spark.catalog.createTable(version, path=path, source="parquet")
        if any(c.isPartition for c in spark.catalog.listColumns(version)):
            spark.catalog.recoverPartitions(version)
        publish_version(spark, name, version)
        return version


def move_version(spark: SparkSession, version: str, path: str) -> None:
    """Let a table version read the files under ``path``, which have its columns and no partitions."""
    spark.sql(f"ALTER TABLE {version} SET LOCATION '{path}'")


def _literal(value) -> str:
    return f"DATE'{value}'" if isinstance(value, dt.date) else repr(value)


def point_partitions_at(spark: SparkSession, name: str, written: DataFrame, path: str, columns: list[str]) -> None:
    """Make the partitions that ``written``, the rows stored under ``path``, holds those of table ``name``; others stay.

    The files that these partitions had before stay too, for queries that still read them.
    """
    found = written.select(*columns).distinct().collect()
    if not found:
        return
    with _SWITCHING:
        version = current_version(spark, name)
        if version is None:
            point_table_at(spark, name, path)
            return
        for row in found:
            spec = ", ".join(f"{c} = {_literal(row[c])}" for c in columns)
            folder = "/".join(f"{c}={row[c]}" for c in columns)
            spark.sql(f"ALTER TABLE {version} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{path}/{folder}'")
            spark.sql(f"ALTER TABLE {version} PARTITION ({spec}) SET LOCATION '{path}/{folder}'")
        spark.catalog.refreshTable(version)


def retire_versions(spark: SparkSession, name: str, keep: int = 2) -> list[str]:
    """Forget all but the ``keep`` newest versions of table ``name`` and return their folders.

    Nothing is deleted. Partitions of a kept version may still lie in an old folder; such folders aren't returned.
    """
    with _SWITCHING:
        versions = sorted(t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}__") and not t.isTemporary)
        current = current_version(spark, name)
        old = [v for v in versions[:len(versions) - keep] if v != current]
        folders = {_location(spark, v) for v in old}
        used = {f for v in versions if v not in old for f in spark.table(v).inputFiles()}
        for version in old:
            spark.sql(f"DROP TABLE {version}")
    return sorted(f for f in folders if not any(u.removeprefix("file:").lstrip("/").startswith(f.removeprefix("file:").strip("/") + "/") for u in used))


def ordered_by(df: DataFrame, time_col: str, partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by ``time_col``, NULLs last, for data skipping.

    Rows of one time, or without any, are spread over several ranges by their hash if they are
    many. Without an explicit count, adaptive execution sizes the ranges from the data.
    """
    key: Column = F.asc_nulls_last(time_col)
    keys = (key, F.xxhash64(*df.columns))
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(key)


def replace_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None,
                  require_rows: bool = False) -> str:
    """Write ``df`` as a new version of table ``name`` and switch the table to it."""
    path = new_version_path(spark, name)
    writer = df.write.mode("errorifexists").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if require_rows:
        check_written(spark, path)
    point_table_at(spark, name, path)
    return path


def _location(spark: SparkSession, version: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {version}").where("col_name = 'Location'").first()["data_type"]


def table_location(spark: SparkSession, name: str) -> str | None:
    """Folder behind the current version of table ``name``, or None when the table does not exist."""
    with _SWITCHING:
        version = current_version(spark, name)
        return _location(spark, version) if version else None
