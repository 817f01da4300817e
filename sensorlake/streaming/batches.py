"""Tables that streams add to, one part for each micro-batch.

A replayed batch replaces its own part, and each stream has parts of its own, so nothing counts
twice. Small parts are merged into larger ones, and those again, so the number of parts to read
grows only with the logarithm of the number of batches. A merge writes a new part first; then the
table switches from the old parts to the new one in a single step.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans.tables import current_version, new_version_name, publish_version
from sensorlake.session import lake_root

#: Parts of a size that are merged into one of the next.
FAN = 10
#: Columns that tell parts apart.
PART = ("stream", "level", "batch_id")


def _folder(spark: SparkSession, table: str, part: tuple) -> str:
    return f"{lake_root(spark)}/{table}/" + "/".join(f"{c}={v}" for c, v in zip(PART, part))


def _with_parts(spark: SparkSession, table: str, version: str, parts: list[tuple]) -> None:
    specs = [f"PARTITION (stream = '{p[0]}', level = {p[1]}, batch_id = {p[2]}) LOCATION '{_folder(spark, table, p)}'" for p in parts]
    spark.sql(f"ALTER TABLE {version} ADD IF NOT EXISTS {' '.join(specs)}")
    spark.catalog.refreshTable(version)


def _new_version(spark: SparkSession, table: str, rows: DataFrame, parts: list[tuple]) -> None:
    """Switch ``table``, with the columns of ``rows``, to these parts."""
    version = new_version_name(table)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE {version} ({columns}, stream STRING, level INT, batch_id BIGINT) USING parquet "
              f"PARTITIONED BY ({', '.join(PART)}) LOCATION '{lake_root(spark)}/{table}'")
    _with_parts(spark, table, version, parts)
    publish_version(spark, table, version)


def parts_of(spark: SparkSession, table: str) -> list[tuple[str, int, int]]:
    """(stream, level, last batch) of every part of ``table``."""
    specs = [dict(x.split("=", 1) for x in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {current_version(spark, table)}").collect()]
    return sorted((s["stream"], int(s["level"]), int(s["batch_id"])) for s in specs)


def append_batch(spark: SparkSession, rows: DataFrame, table: str, batch_id: int, checkpoint: str,
                 merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Store the rows of one micro-batch of the stream with this ``checkpoint``; ``merge`` adds up the rows of several batches."""
    part = (hashlib.sha256(checkpoint.encode()).hexdigest()[:16], 0, batch_id)
    rows.write.mode("overwrite").parquet(_folder(spark, table, part))
    version = current_version(spark, table)
    if version is None:
        _new_version(spark, table, rows, [part])
    else:
        _with_parts(spark, table, version, [part])
    compact(spark, table, merge)


def compact(spark: SparkSession, table: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge parts of a stream while FAN of one size are there. Its newest batch stays apart, as a restart may replay it."""
    while True:
        parts, alike = parts_of(spark, table), defaultdict(list)
        newest = {stream: max(b for s, _, b in parts if s == stream) for stream, _, _ in parts}
        for part in parts:
            if part[2] < newest[part[0]]:
                alike[part[:2]].append(part)
        full = next((found for found in alike.values() if len(found) >= FAN), None)
        if full is None:
            return
        stream, level, last = full[-1]
        merged = merge(spark.read.parquet(*[_folder(spark, table, p) for p in full]))
        merged.coalesce(1 + level).write.mode("overwrite").parquet(_folder(spark, table, (stream, level + 1, last)))
        _new_version(spark, table, merged, [p for p in parts if p not in full] + [(stream, level + 1, last)])
