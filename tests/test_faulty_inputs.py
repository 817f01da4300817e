"""One bad input fails alone; odd but valid inputs come through. All files here are made up for the tests."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from sensorlake.functions.urls import sanitize_name
from sensorlake.operators import conversion as C
from sensorlake.plans import history as hi
from sensorlake.plans import realtime as rt
from sensorlake.sources import files as S
from sensorlake.sources.portal import extract_links
from tests.test_files import _zip, listing


def test_bad_link_leaves_the_others():
    html = '<a href="http://[x">bad</a><a href="/a.csv">A <a name="top">here</a> too</a><a href="b.csv">B</a>'
    assert [(u, t) for _, u, t, _ in extract_links("http://h/p/", html)] == [("http://h/a.csv", "A here too"), ("http://h/p/b.csv", "B")]


def test_very_long_field_and_repeated_names(spark, tmp_path):
    long = "x" * 200_000
    files = {"landing/h/long.csv": f'a;b\n"{long}";1\n'.encode(), "landing/h/names.csv": b"a;a_2;a\n1;2;3\n"}
    rows = {r["path"]: r for r in C.convert_sources(spark, S.csv_sources(listing(spark, files)), str(tmp_path / "out")).collect()}
    assert {r["status"] for r in rows.values()} == {"converted"}
    assert spark.read.parquet(rows["landing/h/long.csv"]["dataset_path"]).first()["a"] == long
    assert spark.read.parquet(rows["landing/h/names.csv"]["dataset_path"]).columns == ["a", "a_2", "a_3"]


def test_delimiter_across_quoted_line_breaks():
    text = 'a;b\n"x, y\nz, w, v";1\n"x, y\nz, w, v";2\n'
    assert S.detect_delimiter(text, False) == ";"


def test_latin_1_file_that_ends_in_an_accent():
    assert S.profile_bytes("a;b\n1;café".encode("latin-1"))[0] == "latin-1"


def test_accents_after_the_sample_are_kept():
    data = ("a;b\n" + "x;1\n" * 130_000 + "café;2\n").encode("latin-1")
    encoding, sep = S.profile_bytes(data)
    assert encoding == "utf-8" and S.read_table_text(data, encoding, sep)[1][-1] == ["café", "2"]


def test_quoted_empty_field_is_a_row():
    assert S.read_table_text(b'a\n\n""\n \nx\n', "utf-8", ";") == (["a"], [[""], ["x"]])


def test_header_only_source_has_column_types(spark):
    sources = S.csv_sources(listing(spark, {"landing/h/head.csv": b"a;b\n"}))
    types = C.column_types(sources).orderBy("column_no").collect()
    assert [(r["column_no"], r["column_name"], r["type"], r["n_null"]) for r in types] == [(1, "a", "string", 0), (2, "b", "string", 0)]


def test_combining_marks_leave_names(spark):
    assert spark.range(1).select(sanitize_name(S.F.lit("an\u0303o 1.csv"))).first()[0] == "an_o_1.csv"


def test_monthly_zips_load_and_bad_ones_are_passed_over(spark):
    head = b"fecha;id;intensidad;extra\r\n"
    files = {"f/01-2025.zip": _zip({"a.txt": b"", "x/B.CSV": head + b"2025-01-02 00:15:00;7;12d;z\r\n2025-01-01 00:00:00;7.0;5;z\r\n"}),
             "g/01-2025.zip": _zip({"a.csv": head + b"x;8;1;\r\n"}), "f/02-2025.zip": b"PK cut", "f/13-2025.zip": _zip({"a.csv": head})}
    for _ in range(2):
        report = hi.load_month_zips(spark, listing(spark, files), "zips_test").collect()
        assert [(r["year"], r["month"], r["filas"]) for r in report] == [(2025, 1, 3)]
        rows = spark.table("zips_test").select("id", "fecha", "intensidad", "vmed", "zip_name").collect()
        assert sorted(map(tuple, rows)) == [(7, "2025-01-01 00:00:00", 5.0, None, "01-2025.zip"), (7, "2025-01-02 00:15:00", None, None, "01-2025.zip"), (8, "x", 1.0, None, "01-2025.zip")]


def test_district_congestion_share(spark):
    archive = spark.createDataFrame(
        [(1, "2025-08-01 09:55:00", 2.0), (1, "2025-08-01 10:02:00", 0.0), (2, "2025-08-01 09:00:00", 3.0), (1, None, 3.0), (1, "2025-08-01 10:03:00", None)],
        "idelem long, t string, nivelServicio double").selectExpr("idelem", "to_timestamp(t) fecha_hora", "nivelServicio")
    points = spark.createDataFrame([(1, 5), (1, 5), (1, 6)], "id long, distrito int")
    got = rt.sensors.district_congestion_share(archive, points).collect()
    assert sorted((r["distrito"] or 0, r["hour"].hour, r["sensor_minutes"], r["congested_minutes"]) for r in got) == [
        (0, 9, 10.0, 10.0), (5, 9, 5.0, 5.0), (5, 10, 12.0, 2.0), (6, 9, 5.0, 5.0), (6, 10, 12.0, 2.0)]


def test_congestion_over_midnight(spark):
    archive = spark.createDataFrame([(1, "2025-08-01 23:57:00", 2.0), (1, "2025-08-02 00:02:00", 0.0), (2, "2025-08-01 23:55:00", 2.0), (2, "2025-08-02 00:20:00", 2.0)],
                                    "idelem long, t string, nivelServicio double").selectExpr("idelem", "to_timestamp(t) fecha_hora", "nivelServicio")
    got = rt.sensors.district_congestion_share(archive, spark.createDataFrame([(1, 5), (2, 5)], "id long, distrito int")).collect()
    assert sorted((r["hour"].isoformat(), r["sensor_minutes"], r["congested_minutes"]) for r in got) == [
        ("2025-08-01T23:00:00", 8.0, 8.0), ("2025-08-02T00:00:00", 27.0, 17.0)]


def test_jobs_started_together_agree(spark, data_root):
    folder = f"{data_root}/sf0.001"
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(lambda _: rt.snapshot_readings_job(spark, folder).count(), range(4)))
    assert len(set(counts)) == 1 and counts[0] > 0


def test_current_state_holds_only_the_snapshots_given(spark, tmp_path, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/snapshot_docs.parquet").orderBy("path")
    for part in (docs.limit(20), docs.orderBy(S.F.desc("path")).limit(20)):
        part.write.mode("overwrite").parquet(str(tmp_path / "snapshot_docs.parquet"))
        state, readings = rt.sensor_latest_state_job(spark, str(tmp_path)), rt.snapshot_readings_job(spark, str(tmp_path))
        assert state.count() > 0 and state.select("idelem", "fecha_hora").exceptAll(readings.select("idelem", "fecha_hora").distinct()).count() == 0


def test_snapshots_in_other_encodings(spark):
    def document(encoding, name):
        return f'<?xml version="1.0" encoding="{encoding}"?><pms><pm><idelem>7</idelem><descripcion>{name}</descripcion></pm></pms>'

    files = {"good.xml": document("utf-8", "año").encode(), "gb.xml": document("gb2312", "中文").encode("gb2312"), "jis.xml": document("Shift_JIS", "日本").encode("shift_jis"),
             "none.xml": document("x-unknown", "a").encode(), "wrong.xml": document("gb2312", "a").encode() + b"\xff", "cut.xml": b"<pms><pm>", "empty.xml": b""}
    parsed = rt.type_readings(rt.parse_snapshot_files(listing(spark, files)), placeholders=True).collect()
    assert {r["snapshot_path"]: (r["parsed"], r["descripcion"]) for r in parsed} == {
        "good.xml": (True, "año"), "gb.xml": (True, "中文"), "jis.xml": (True, "日本"), **dict.fromkeys(["none.xml", "wrong.xml", "cut.xml", "empty.xml"], (False, ""))}
