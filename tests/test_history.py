"""History jobs against DuckDB SQL over the same tables, plus the partition-replacement rules."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import history as hi
from sensorlake.plans.tables import table_location
from tests.test_plans import plan_text
from sensorlake.plans import expected_sql
from tests import oracle

EXACT = ["history_load_all", "history_month_load", "history_load_summary", "history_export_summary", "history_daily_sensor_summary",
         "history_quality_report", "history_duplicate_intervals", "history_coverage_gaps",
         "history_rolling_hour_flow", "history_hour_of_day_profile", "history_month_over_month",
         "district_hourly_flow", "top_sensors_per_district", "history_error_rate", "history_regular_series"]


def test_export_is_ordered_and_written(spark, data_root, tmp_path):
    history = spark.read.parquet(f"{data_root}/odd/traffic_history.parquet")
    summary = hi.ordered_summary(spark, history)
    assert plan_text(summary).count("Exchange") == 0
    paths = hi.export_history_summary(spark, summary, str(tmp_path / "out"))
    in_order = [str(r["id"]) for r in summary.collect()]
    for kind in ("parquet", "csv"):
        files = sorted((tmp_path / "out" / f"resumen_diario.{kind}").glob("part-*"))
        assert [str(r["id"]) for file in files for r in spark.read.option("header", True).format(kind).load(str(file)).collect()] == in_order
    csv = spark.read.option("header", True).csv(paths["csv"])
    assert csv.count() == spark.read.parquet(paths["parquet"]).count() > 0
    assert csv.where(F.col("intensidad_media") == "NA").count() == \
        spark.read.parquet(paths["parquet"]).where(F.col("intensidad_media").isNull()).count()
    ordered = [r["fecha"] for r in hi.history_export_summary_job(spark, f"{data_root}/odd").collect()]
    present = [f for f in ordered if f is not None]
    assert present == sorted(present, reverse=True)


def test_month_load_replaces_only_its_partition(spark, data_root):
    folder = f"{data_root}/sf0.01"
    hi.history_load_all_job(spark, folder)
    location = table_location(spark, hi.HISTORY_TABLE)
    before = {r["path"]: r["modificationTime"] for r in
              spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
              .select("path", "modificationTime").collect() if "month=7" not in r["path"]}
    part = hi.history_month_load_job(spark, folder, 2025, 7)
    expected = spark.read.parquet(f"{folder}/traffic_history.parquet").where("zip_name = '07-2025.zip'").count()
    assert part.count() == expected
    after = {r["path"]: r["modificationTime"] for r in
             spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
             .select("path", "modificationTime").collect() if "month=7" not in r["path"]}
    assert before == after
    assert spark.table(hi.HISTORY_TABLE).count() == spark.read.parquet(f"{folder}/traffic_history.parquet").count()


def test_flow_quantiles_within_rank_bounds(spark, data_root):
    folder = f"{data_root}/odd"
    values = {}
    for r in spark.read.parquet(f"{folder}/traffic_history.parquet").where("intensidad IS NOT NULL") \
            .select("id", "intensidad").collect():
        values.setdefault(r["id"], []).append(r["intensidad"])
    rows = hi.history_flow_quantiles_job(spark, folder).collect()
    assert {r["id"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["id"]])
        n = len(vals)
        assert r["n_values"] == n
        for q, got in ((0.5, r["flow_p50"]), (0.9, r["flow_p90"]), (0.99, r["flow_p99"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_sensors_per_day_within_bounds(spark, data_root):
    folder = f"{data_root}/odd"
    _, exact = oracle.duckdb_rows(expected_sql("history_distinct_sensors_per_day_exact"), folder)
    exact = dict(exact)
    got = {r["day"]: r["sensors_estimate"] for r in hi.history_distinct_sensors_per_day_approx_job(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_backfill_leaves_no_other_months(spark, data_root, tmp_path):
    # Made-up history file for a month the landed history does not have.
    extra = spark.createDataFrame([(1, "2025-08-01 00:00:00", "URB", 1.0, 1.0, 1.0, 0.0, "N", 15, "08-2025.zip")],
                                  "id bigint, fecha string, tipo_elem string, intensidad double, ocupacion double, "
                                  "carga double, vmed double, error string, periodo_integracion int, zip_name string")
    extra.write.parquet(str(tmp_path / "traffic_history.parquet"))
    hi.history_load_all_job(spark, str(tmp_path))
    folder = f"{data_root}/sf0.01"
    loaded = hi.history_load_all_job(spark, folder)
    assert loaded.where("month = 8").count() == 0
    assert loaded.count() == spark.read.parquet(f"{folder}/traffic_history.parquet").count()


def test_loads_started_together_return_their_own_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/traffic_history.parquet")
    july = rows.where("zip_name = '07-2025.zip'").count()
    jobs = [hi.history_load_all_job, lambda s, f: hi.history_month_load_job(s, f, 2025, 7)] * 3
    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(lambda job: job(spark, folder).count(), jobs)) == [rows.count(), july] * 3
    assert spark.table(hi.HISTORY_TABLE).count() == rows.count()


def test_readers_of_a_month_are_not_disturbed(spark, data_root):
    folder = f"{data_root}/sf0.001"
    hi.history_load_all_job(spark, folder)
    before = spark.table(hi.HISTORY_TABLE).where("month = 7")
    n = before.count()
    hi.history_month_load_job(spark, folder, 2025, 7)
    assert before.count() == n == spark.table(hi.HISTORY_TABLE).where("month = 7").count()
