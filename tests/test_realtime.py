"""Realtime jobs against SQL over a plain-Python parse of the same landed snapshots."""

from __future__ import annotations

import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.plans import realtime as rt
from sensorlake.sources import snapshots
from tests import brute_force, oracle

SQL_DIR = Path(__file__).resolve().parents[1] / "sensorlake" / "plans" / "sql" / "readings"
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, brute_force.readings_connection(folder)


def _sql(con, name):
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    return [d[0] for d in cur.description], cur.fetchall()


def _spark_rows(spark, job, folder):
    return job(spark, folder).collect()


def test_snapshot_readings_match_plain_parse(spark, case):
    folder, con = case
    cols, ref = [d[0] for d in con.execute("SELECT * FROM snapshot_readings").description], \
        con.execute("SELECT * FROM snapshot_readings").fetchall()
    got = rt.snapshot_readings_job(spark, folder)
    assert tuple(got.columns) == tuple(cols)
    oracle.assert_same_rows(got.collect(), ref, cols)


UNORDERED = ["readings_enriched", "minute_area_level_summary", "snapshot_validation_report", "readings_quarantine",
             "sensor_latest_state", "readings_archive_upsert", "congestion_episodes", "stale_sensor_readings",
             "snapshot_sensor_coverage", "unmatched_sensor_keys", "realtime_snapshot_ingest",
             "busiest_sensors_located", "readings_conform", "sensor_snapshot_presence"]
ORDERED = ["latest_readings", "top_sensor_instants", "top_sensors", "recent_enriched", "minute_series"]


def test_approx_distinct_sensors_within_bounds(spark, case):
    folder, con = case
    _, exact = _sql(con, "approx_distinct_sensors_per_minute_exact")
    exact = dict(exact)
    got = {r["minuto"]: r["sensors_estimate"] for r in rt.approx_distinct_sensors_per_minute_job(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_subarea_quantiles_within_rank_bounds(spark, case):
    folder, con = case
    values = {}
    for sub, v in con.execute("SELECT subarea, intensidad FROM snapshot_readings WHERE intensidad IS NOT NULL").fetchall():
        values.setdefault(sub, []).append(v)
    rows = rt.subarea_flow_quantiles_job(spark, folder).collect()
    assert {r["subarea"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["subarea"]])
        n = len(vals)
        assert r["n_values"] == n
        for q, got in ((0.5, r["flow_p50"]), (0.9, r["flow_p90"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_map_markers_rows_are_kept_readings(spark, case):
    folder, con = case
    kept = con.execute("""WITH a AS (SELECT max(fecha_hora) m FROM snapshot_readings)
        SELECT count(*) FROM snapshot_readings, a
        WHERE fecha_hora >= a.m - INTERVAL 30 MINUTE AND st_x IS NOT NULL AND st_y IS NOT NULL""").fetchone()[0]
    rows = rt.map_markers_job(spark, folder).collect()
    assert len(rows) == min(1000, kept)
    for r in rows:
        assert r["lon"] is not None and r["lat"] is not None
        if r["intensidad"] is None:
            assert r["radius"] is None
        else:
            assert r["radius"] == max(3.0, min(10.0, r["intensidad"] / 100))
        assert r["label"].startswith(f"<b>idelem:</b> {r['idelem'] if r['idelem'] is not None else 'NA'}<br>")
        assert f"<b>hora:</b> {r['t']:%Y-%m-%d %H:%M:%S}<br>" in r["label"]


def test_demo_preview_rows_come_from_enriched_view(spark, case):
    folder, con = case
    rows = rt.demo_realtime_preview_job(spark, folder).collect()
    enriched = spark.table(rt.ENRICHED_VIEW).select("fecha_hora", "idelem", "desc_punto", "intensidad", "ocupacion",
                                                    "nivelServicio").collect()
    assert len(rows) == min(20, len(enriched))
    pool = [tuple(r) for r in enriched]
    for r in rows:
        assert tuple(r) in pool
    assert spark.catalog.tableExists(rt.POINTS_TABLE)
    assert {v.name for v in spark.catalog.listTables()} >= {rt.ENRICHED_VIEW, rt.SUMMARY_VIEW}


def test_quarantine_and_clean_partition_the_input(spark, case):
    folder, _ = case
    rt.readings_quarantine_job(spark, folder)
    clean = spark.table(rt.CLEAN_TABLE).count()
    bad = spark.table(rt.QUARANTINE_TABLE).count()
    assert clean + bad == rt.snapshot_readings_job(spark, folder).count()


def test_upsert_jobs_are_idempotent(spark, case):
    folder, _ = case
    first = sorted(map(tuple, rt.readings_archive_upsert_job(spark, folder).collect()), key=str)
    again = sorted(map(tuple, rt.readings_archive_upsert_job(spark, folder).collect()), key=str)
    assert first == again
    a = sorted(map(tuple, rt.sensor_latest_state_job(spark, folder).collect()), key=str)
    b = sorted(map(tuple, rt.sensor_latest_state_job(spark, folder).collect()), key=str)
    assert a == b


def test_ingest_table_is_stored_in_time_order(spark, case):
    folder, _ = case
    rows = rt.realtime_snapshot_ingest_job(spark, folder).collect()
    times = [r["fecha_hora"] for r in rows]
    present = [t for t in times if t is not None]
    assert present == sorted(present)
    assert all(t is None for t in times[len(present):])


def test_conform_names_missing_columns(spark):
    from sensorlake.operators.conform import conform
    df = spark.createDataFrame([(1, 2.0)], "id bigint, intensidad double")
    with pytest.raises(ValueError, match="time.*ocupacion|ocupacion.*time"):
        conform(df, "custom")


def test_large_documents_are_let_go_while_read():
    # Records made up for the test.
    record = "<pm>" + "".join(f"<{name}>%d</{name}>" for name in snapshots.PM_FIELDS) + "</pm>"
    content = ("<pms><fecha_hora>t</fecha_hora>" + "".join(record % ((i,) * 14) for i in range(20_000)) + "</pms>").encode()
    tracemalloc.start()
    time, records = snapshots.parse_document(content)
    kept, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert time == "t" and records == [(str(i),) * 14 for i in range(20_000)]
    assert peak < 1.5 * kept
    assert snapshots.parse_document(content[:-1]) is None


def test_extracted_records_take_less_memory_than_their_document():
    # Records made up for the test.
    record = "<pm>" + "".join(f"<{name}>%d</{name}>" for name in snapshots.PM_FIELDS) + "</pm>"
    content = ("<pms>" + "".join(record % ((i,) * 14) for i in range(20_000)) + "</pms>").encode()
    files = pa.RecordBatch.from_pydict({"path": ["a"], "modificationTime": pa.array([0], pa.timestamp("us", tz="UTC")), "content": [content]})
    before, packed, positions = pa.total_allocated_bytes(), 0, []
    tracemalloc.start()
    for rows in snapshots._extract_batches([files]):
        packed = max(packed, pa.total_allocated_bytes() - before)
        positions.append((rows["pm_pos"][0].as_py(), rows["raw_idelem"][0].as_py(), rows["n_pm"][0].as_py(), len(rows)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert positions == [(i + 1, str(i), 20_000, 2_000) for i in range(0, 20_000, 2_000)]
    assert peak + packed < len(content)


def test_records_within_records_keep_their_order():
    content = b"<pms><grupo><pm><idelem>1</idelem><pm><idelem>2</idelem></pm><error/></pm></grupo><pm><idelem>3</idelem></pm></pms>"
    _, records = snapshots.parse_document(content)
    assert [(r[1], r[10]) for r in records] == [("1", ""), ("2", None), ("3", None)]
