"""Tables stay readable while they are replaced or merged, and stream batches count once however they are stored."""

from __future__ import annotations

import threading
import uuid

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import merge
from sensorlake.plans.tables import replace_table, retire_versions, table_location
from sensorlake.streaming import batches


def name(kind):
    return f"{kind}_{uuid.uuid4().hex[:8]}"


def test_readers_never_miss_a_partitioned_table(spark):
    table, stop, seen, failed = name("replaced"), threading.Event(), set(), []
    replace_table(spark, spark.range(1).withColumn("part", F.lit(0)), table, ["part"])

    def read():
        while not stop.is_set():
            try:
                seen.add(tuple(sorted(map(tuple, spark.table(table).collect()))))
            except Exception as exc:
                failed.append(exc)

    reader = threading.Thread(target=read)
    reader.start()
    versions = [tuple((i, n % 2) for i in range(n)) for n in range(1, 8)]
    for n in range(1, 8):
        replace_table(spark, spark.range(n).withColumn("part", F.lit(n % 2)), table, ["part"])
    stop.set()
    reader.join()
    assert not failed and seen <= {((0, 0),), *versions}


def test_retired_versions_keep_the_table(spark):
    table = name("retired")
    folders = [replace_table(spark, spark.range(n), table) for n in (1, 2, 3, 4)]
    assert [f.removeprefix("file:") for f in retire_versions(spark, table)] == folders[:2]
    assert spark.table(table).count() == 4 and table_location(spark, table).removeprefix("file:") == folders[3]
    assert retire_versions(spark, table) == []


def test_failed_merge_leaves_every_day(spark):
    table = name("merged")
    total = lambda rows: rows.groupBy("k", "day").agg(F.sum("n").alias("n"))
    rows = lambda *r: spark.createDataFrame(r, "k int, day string, n long").withColumn("day", F.to_date("day"))
    merge.merge_table(spark, table, rows((1, "2025-08-01", 1), (1, "2025-08-02", 2)), total, "day")
    with pytest.raises(Exception, match="made to fail"):
        merge.merge_table(spark, table, rows((1, "2025-08-02", 5)), lambda r: total(r).withColumn("n", F.raise_error(F.lit("made to fail")).cast("long")), "day")
    assert sorted((str(r["day"]), r["n"]) for r in spark.table(table).collect()) == [("2025-08-01", 1), ("2025-08-02", 2)]
    merge.merge_table(spark, table, rows((1, "2025-08-02", 5), (2, "2025-08-03", 1)), total, "day")
    assert sorted((str(r["day"]), r["k"], r["n"]) for r in spark.table(table).collect()) == [("2025-08-01", 1, 1), ("2025-08-02", 1, 7), ("2025-08-03", 2, 1)]


def test_batches_are_merged_and_count_once(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN", 3)
    table = name("summed")
    total = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    add = lambda batch, stream="a": batches.append_batch(spark, spark.createDataFrame([(batch % 2, 1)], "k int, n long"), table, batch, stream, total)
    for batch in range(14):
        add(batch)
        add(batch)  # replayed after a restart
        assert spark.table(table).agg(F.sum("n")).first()[0] == batch + 1
    assert len(batches.parts_of(spark, table)) <= 6
    # A merge that stops before the switch leaves the table as it was, and is done again later.
    with monkeypatch.context() as m:
        m.setattr(batches, "_new_version", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            for batch in range(14, 20):
                add(batch)
                stopped = batch + 1
    add(stopped)
    # Another stream's batch 0 doesn't replace the first one's.
    add(0, "b")
    assert spark.table(table).agg(F.sum("n")).first()[0] == stopped + 2
