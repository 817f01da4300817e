"""Readers and writers: time-clustered tables, catalog or path sources, landed XML folders."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from sensorlake.plans.sinks import write_clustered
from sensorlake.plans.tables import replace_table
from sensorlake.sources.snapshots import read_landed_xml, snapshot_readings
from sensorlake.sources.tables import read_source


def test_clustered_files_hold_disjoint_sorted_time_ranges(spark, tmp_path):
    rows = [(i, dt.datetime(2025, 8, 1) + dt.timedelta(minutes=(i * 37) % 1000)) for i in range(2000)]
    rows.append((9999, None))
    df = spark.createDataFrame(rows, "k int, t timestamp").repartition(8)
    write_clustered(df, str(tmp_path / "c"), "t", partitions=4)
    back = spark.read.parquet(str(tmp_path / "c")).withColumn("f", F.input_file_name())
    ranges = sorted((r["lo"], r["hi"]) for r in back.where("t IS NOT NULL").groupBy("f")
                    .agg(F.min("t").alias("lo"), F.max("t").alias("hi")).collect())
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert back.count() == 2001


def test_read_source_by_name_or_path(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    replace_table(spark, df, "lecturas_prueba")
    assert read_source(spark, "lecturas_prueba").count() == 1
    df.write.parquet(str(tmp_path / "p"))
    assert read_source(spark, str(tmp_path / "p")).count() == 1


def test_landed_xml_folder(spark, tmp_path):
    # Made-up snapshot for the test: one record at the top and one inside a group.
    doc = ("<pms><pm><idelem>1</idelem><intensidad>5</intensidad></pm>"
           "<grupo><pm><idelem>2</idelem><intensidad>n/d</intensidad></pm></grupo></pms>")
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "a.xml").write_text(doc)
    (tmp_path / "d" / "notes.txt").write_text("not a snapshot")
    rows = snapshot_readings(read_landed_xml(spark, str(tmp_path / "d"))).orderBy("pm_pos").collect()
    assert [(r["pm_pos"], r["idelem"], r["intensidad"]) for r in rows] == [(1, 1, 5.0), (2, 2, None)]


def test_tables_replaced_from_several_threads(spark):
    def replace(n: int) -> int:
        rows = spark.range(n).withColumn("part", F.lit(n))
        return spark.read.parquet(replace_table(spark, rows, "tabla_compartida", ["part"])).count()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(replace, [1, 2, 3, 4])) == [1, 2, 3, 4]
    assert spark.table("tabla_compartida").count() in {1, 2, 3, 4}
