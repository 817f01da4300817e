"""The index of snapshots: what is parsed, and that windows come out as if everything were. Snapshots are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from sensorlake.operators import realtime
from sensorlake.plans import realtime as rt
from sensorlake.plans import snapshot_index
from sensorlake.sources.snapshots import snapshot_facts, snapshot_readings
from tests.test_files import LISTING
from tests.test_plans import plan_text


def snapshot(minute: int, sensors=(1, 2)) -> bytes:
    time = dt.datetime(2025, 8, 1) + dt.timedelta(minutes=minute)
    return ("<pms>" + "".join(f"<pm><fecha_hora>{time:%Y-%m-%dT%H:%M:%S}</fecha_hora><idelem>{i}</idelem><intensidad>{minute + i}</intensidad></pm>" for i in sensors) + "</pms>").encode()


def land(spark, contents: dict[str, bytes], landed=0):
    return spark.createDataFrame([(p, dt.datetime(2025, 8, 2, 0, landed), len(c), c) for p, c in contents.items()], LISTING)


@pytest.fixture
def parsed(monkeypatch):
    """The numbers of files that were parsed for the index."""
    seen = []
    monkeypatch.setattr(snapshot_index, "snapshot_facts", lambda files: seen.append(files.count()) or snapshot_facts(files))
    return seen


def test_windows_parse_recent_snapshots_only(spark, parsed):
    contents = {f"{m:03}.xml": snapshot(m) for m in range(0, 300, 10)} | {"bad.xml": b"<pms>", "none.xml": b"<pms/>"}
    files, origin = land(spark, contents), uuid.uuid4().hex
    for kept in (False, True, True):
        snapshot_index.known_snapshots(spark, files, origin, keep=kept)
    readings, as_of = snapshot_index.recent_readings(spark, files, origin, 60)
    assert parsed == [32, 32, 0, 0]
    assert {r[0] for r in readings.select("snapshot_path").distinct().collect()} == {f"{m:03}.xml" for m in range(230, 300, 10)}
    want = realtime.top_sensors(snapshot_readings(files)).collect()
    assert realtime.top_sensors(readings, as_of=as_of).collect() == want and len(want) == 2


def test_changed_and_new_files_are_parsed_again(spark, parsed):
    origin = uuid.uuid4().hex
    snapshot_index.known_snapshots(spark, land(spark, {"a.xml": snapshot(0), "b.xml": snapshot(5)}), origin, keep=True)
    files = land(spark, {"a.xml": snapshot(0)}).union(land(spark, {"b.xml": snapshot(600), "c.xml": snapshot(1)}, landed=1))
    found = {r["path"]: r["last_time"].hour for r in snapshot_index.known_snapshots(spark, files, origin).collect()}
    assert parsed == [2, 2] and found == {"a.xml": 0, "b.xml": 10, "c.xml": 0}


def test_no_files(spark):
    readings, as_of = snapshot_index.recent_readings(spark, land(spark, {"a.xml": b""}).where("false"), uuid.uuid4().hex, 60)
    assert realtime.top_sensors(readings, as_of=as_of).collect() == []


def test_windows_have_one_parse_in_their_plan(spark, data_root):
    for job in (rt.top_sensors_job, rt.recent_enriched_job):
        assert plan_text(job(spark, f"{data_root}/sf0.01")).split("\n\n")[0].count("MapInArrow") == 1
