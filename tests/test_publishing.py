"""Publishing live readings: document times, quality gate, GeoJSON, and comparison with the history."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.comparison import flow_anomalies, reconcile_flows
from sensorlake.operators.discovery import audit_catalog_links
from sensorlake.plans import realtime as rt
from sensorlake.plans.history import loaded_history
from sensorlake.sources.snapshots import readings_with_document_time


def _snapshots(spark, docs: dict[str, str]):
    """Made-up snapshots for the test."""
    rows = [(p, dt.datetime(2025, 8, 1), t.encode()) for p, t in docs.items()]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, content binary")


def test_document_time_fills_missing_times_only(spark):
    own = "<pm><fecha_hora>2025-08-01T10:00:00Z</fecha_hora></pm>"
    files = _snapshots(spark, {
        "local": f"<pms><fecha_hora> 1/8/2025 09:30:00 </fecha_hora>{own}<pm/><pm><fecha_hora>x</fecha_hora></pm></pms>",
        "iso": "<pms><pm/><fecha_hora>2025-08-01T09:00:00+01:00</fecha_hora></pms>", "none": "<pms><pm/></pms>"})
    got = {(r["snapshot_path"], r["pm_pos"]): (r["fecha_hora"], r["time_source"])
           for r in readings_with_document_time(files).withColumn("fecha_hora", F.col("fecha_hora").cast("string")).collect()}
    assert got == {
        ("local", 1): ("2025-08-01 10:00:00", "reading"), ("local", 2): ("2025-08-01 07:30:00", "document"),
        ("local", 3): ("2025-08-01 07:30:00", "document"), ("iso", 1): ("2025-08-01 08:00:00", "document"),
        ("none", 1): (None, None)}


def test_only_valid_snapshots_are_published(spark):
    def doc(occupancy):
        return f"<pms><pm><fecha_hora>2025-08-01T10:00:00Z</fecha_hora><ocupacion>{occupancy}</ocupacion></pm></pms>"

    files = _snapshots(spark, {"good": doc(5), "bad": doc(101), "broken": "<pms>", "timeless": "<pms><pm/></pms>"})
    got = {r["snapshot_path"]: (r["n_readings"], r["failed_rules"], r["published"])
           for r in rt.publish_valid_snapshots(spark, files, "validado_prueba").collect()}
    assert got == {"good": (1, [], True), "bad": (1, ["ocupacion_range"], False), "broken": (0, ["row_count"], False),
                   "timeless": (1, ["fecha_hora_null"], False)}
    assert [r["snapshot_path"] for r in spark.table("validado_prueba").collect()] == ["good"]
    with pytest.raises(ValueError, match="broken.*row_count"):
        rt.publish_valid_snapshots(spark, files.where("path != 'good'"), "validado_prueba", stop_on_failure=True)
    assert spark.table("validado_prueba").count() == 1


def test_geojson_features(spark, data_root, tmp_path):
    located = rt.sensor_state_geojson_job(spark, f"{data_root}/sf0.01", str(tmp_path / "g"))
    features = [json.loads(r[0]) for r in spark.read.text(str(tmp_path / "g")).collect()]
    rows = {r["idelem"]: r for r in located.collect()}
    assert len(features) == located.count() > 0
    for f in features:
        row = rows[f["properties"]["idelem"]]
        assert f["type"] == "Feature" and f["geometry"] == {"type": "Point", "coordinates": [row["longitud"], row["latitud"]]}
        assert f["properties"]["desc_punto"] == row["desc_punto"] and f["properties"]["fecha_hora"].endswith("Z")
        assert set(f["properties"]) == set(located.columns) - {"longitud", "latitud"}


def test_flow_anomalies_against_sorted_lists(spark, data_root):
    folder = f"{data_root}/odd"
    history, readings = loaded_history(spark, folder), rt.snapshot_readings_job(spark, folder)
    flows: dict = {}
    for r in history.dropna(subset=["id", "ts", "intensidad"]).select("id", F.hour("ts").alias("h"), "intensidad").collect():
        flows.setdefault((r["id"], r["h"]), []).append(r["intensidad"])
    expected = []
    for r in readings.dropna(subset=["idelem", "fecha_hora", "intensidad"]).withColumn("h", F.hour("fecha_hora")).collect():
        seen = sorted(flows.get((r["idelem"], (r["h"] + 2) % 24), []))
        if seen:
            q1, q3 = seen[math.ceil(len(seen) / 4) - 1], seen[math.ceil(3 * len(seen) / 4) - 1]
            if not q1 - (q3 - q1) <= r["intensidad"] <= q3 + (q3 - q1):
                expected.append((r["snapshot_path"], r["pm_pos"], len(seen), q1, q3))
    got = flow_anomalies(readings, history, k=1).select("snapshot_path", "pm_pos", "n_history", "q1", "q3").collect()
    assert expected and sorted(map(tuple, got)) == sorted(expected)


def test_feeds_are_compared_where_both_have_a_quarter_hour(spark):
    at = lambda hour, minute: dt.datetime(2025, 8, 1, hour, minute)
    # Made-up flows: history is local time, two hours ahead of the readings.
    live = spark.createDataFrame([(1, at(8, 0), 10.0), (1, at(8, 14), 30.0), (1, at(8, 15), 50.0), (1, at(9, 0), 7.0),
                                  (2, at(8, 0), None)], "idelem bigint, fecha_hora timestamp, intensidad double")
    history = spark.createDataFrame([(1, at(10, 0), 20.0), (1, at(10, 15), 10.0), (2, at(10, 0), 1.0)],
                                    "id bigint, ts timestamp_ntz, intensidad double")
    assert [tuple(r) for r in reconcile_flows(live, history).collect()] == [(1, 2, 35.0, 15.0, 20.0, True)]


def test_catalogue_addresses_end_at_the_delimiter(spark):
    lines = spark.createDataFrame([(1, "a;HTTP://Web.example/A;http://web.example/A"), (2, "http://web.example/A\u00a0x"),
                                   (3, "http://web.example/b,")], "line_no bigint, text string")
    fetched = "url string, {} timestamp, http_status int"
    day = lambda n: dt.datetime(2025, 1, n)
    pages = spark.createDataFrame([("http://WEB.example/A", day(1), 200), ("http://web.example/A", day(2), 0)], fetched.format("fetched_at"))
    probes = spark.createDataFrame([("http://web.example/A", day(3), 200)], fetched.format("checked_at"))
    assert sorted(tuple(r) for r in audit_catalog_links(lines, pages, probes).collect()) == [
        ("http://web.example/A", 2, 0, "broken"), ("http://web.example/b", 1, None, "unchecked")]
