"""Landed-file profiling, tolerant scanning and conversion on hand-made files."""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import conversion as C
from sensorlake.sources import files as S

T0 = dt.datetime(2025, 8, 4, 6, 0)
LISTING = "path string, modificationTime timestamp, length bigint, content binary"
TABLE = [["distrito", "barrio", "valor"], ["1", "Año Nuevo", "12.5"], ["2", "Peñalver", "NA"], ["3", "Úbeda", "7"]]


def listing(spark, files: dict[str, bytes]):
    return spark.createDataFrame([(p, T0, len(c), c) for p, c in files.items()], LISTING)


def _csv_bytes(sep: str, encoding: str) -> bytes:
    text = "\r\n".join(sep.join(row) for row in TABLE) + "\r\n"
    return text.encode(encoding)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


ENCODINGS = {"utf-8": "utf-8", "utf-8-sig": "utf-8-sig", "latin-1": "latin-1", "utf-16": "utf-16"}
SEPS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}


def test_single_column_file_falls_back_to_semicolon(spark):
    df = listing(spark, {"landing/h/one.csv": b"nombre\nAna\nLuis\n"})
    assert S.profile_sources(S.csv_sources(df)).first()["sep"] == ";"


def test_tolerant_scan_drops_long_rows_and_pads_short_ones(spark):
    df = listing(spark, {"landing/h/t.csv": b'a;b;c\n1;2;3\n4;5\n6;7;8;9\n"x;y";2\n\n"q ""z""";1;2\n'})
    rows = {}
    for r in C.tolerant_cells(S.scan_sources(S.csv_sources(df)), S.profile_sources(S.csv_sources(df))).collect():
        rows.setdefault(r["row_no"], []).append((r["column_no"], r["value"]))
    got = {k: [v for _, v in sorted(cols)] for k, cols in rows.items()}
    assert got == {1: ["1", "2", "3"], 2: ["4", "5", None], 3: ["x;y", "2", None], 4: ['q "z"', "1", "2"]}


def test_zip_members(spark):
    good = _zip({"a.csv": b"x;y\n1;2\n", "d/B.CSV": b"x;y\n3;4\n", "notes.txt": b"hola"})
    no_csv = _zip({"LEEME.txt": b"sin datos"})
    truncated = good[: len(good) // 2]
    df = listing(spark, {"landing/h/good.zip": good, "landing/h/none.zip": no_csv, "landing/h/cut.ZIP": truncated})
    got = {(r["path"], r["member"], r["pos"], r["error"]) for r in S.explode_zips(df).collect()}
    assert got == {("landing/h/good.zip", "a.csv", 1, None), ("landing/h/good.zip", "d/B.CSV", 2, None),
                   ("landing/h/none.zip", None, None, "no_csv"), ("landing/h/cut.ZIP", None, None, "unreadable")}
    first = {r["member"] for r in S.explode_zips(df, first_only=True).where("path = 'landing/h/good.zip'").collect()}
    assert first == {"a.csv"}


def test_column_types(spark):
    data = b"i;d;b;s;e;big\n1;1.5;true;x;;1\n-2;2e3;FALSE;NA;NA;99999999999999999999\n;3;True;1,5;;2\n"
    df = listing(spark, {"landing/h/t.csv": data})
    types = {r["column_name"]: (r["type"], r["n_null"]) for r in
             C.column_types(S.csv_sources(df)).collect()}
    assert types == {"i": ("bigint", 1), "d": ("double", 0), "b": ("boolean", 0), "s": ("string", 1),
                     "e": ("string", 3), "big": ("double", 0)}


def test_conversion_continues_after_a_bad_source(spark, tmp_path):
    files = {"landing/h/good.csv": _csv_bytes(";", "utf-8"), "landing/h/empty.csv": b"",
             "landing/h/pack.zip": _zip({"inner.csv": _csv_bytes(",", "latin-1")})}
    outcomes = C.convert_sources(spark, S.csv_sources(listing(spark, files)), str(tmp_path / "out")).collect()
    got = {(r["path"], r["member"]): (r["status"], r["n_rows"], r["n_columns"], r["parquet_name"]) for r in outcomes}
    targets = {(r["path"], r["member"]): r["dataset_path"] for r in outcomes}
    assert got[("landing/h/good.csv", "")] == ("converted", 3, 3, "good.parquet")
    assert got[("landing/h/empty.csv", "")][0] == "error"
    assert got[("landing/h/pack.zip", "inner.csv")] == ("converted", 3, 3, "inner.parquet")
    data = spark.read.parquet(targets[("landing/h/good.csv", "")])
    assert dict(data.dtypes) == {"distrito": "bigint", "barrio": "string", "valor": "double"}
    assert [tuple(r) for r in data.orderBy("distrito").collect()] == [(1, "Año Nuevo", 12.5), (2, "Peñalver", None),
                                                                       (3, "Úbeda", 7.0)]


def test_files_with_one_header_become_one_dataset(spark, tmp_path):
    files = {"landing/h/a.csv": b"n;t\n1;x\n2;\n", "landing/h/b ñ.csv": "n,t\n1.5,é\n".encode("latin-1"),
             "landing/h/c.csv": b"t;n\n", "landing/h/empty.csv": b""}
    got = {tuple(r["columns"]): (r["types"], r["n_sources"], r["n_rows"])
           for r in C.unite_by_header(spark, S.csv_sources(listing(spark, files)), str(tmp_path / "out")).collect()}
    assert got == {("n", "t"): (["double", "string"], 2, 3), ("t", "n"): (["string", "string"], 1, 0)}
    rows = [tuple(r) for folder in (tmp_path / "out").iterdir()
            for r in spark.read.parquet(str(folder)).select("path", "member", "n", "t").collect()]
    assert sorted(rows, key=str) == [("landing/h/a.csv", "", 1.0, "x"), ("landing/h/a.csv", "", 2.0, None),
                                     ("landing/h/b ñ.csv", "", 1.5, "é")]


def test_fallback_reports_sources_whose_first_read_fails(spark):
    df = listing(spark, {"landing/h/ok.csv": b"a;b\n1;2\n", "landing/h/blank.csv": b"\n\n"})
    rows = {r["path"]: r for r in S.choose_read_options(S.csv_sources(df)).collect()}
    assert set(rows) == {"landing/h/blank.csv"}
    row = rows["landing/h/blank.csv"]
    assert (row["detected_encoding"], row["detected_sep"]) == ("utf-8", ";")
    assert row["attempt"] is None or 2 <= row["attempt"] <= 20


def test_read_csv_inferred_detects_the_delimiter(spark, tmp_path):
    target = tmp_path / "puntos.csv"
    target.write_bytes(_csv_bytes("|", "latin-1"))
    df = S.read_csv_inferred(spark, str(target))
    assert dict(df.dtypes) == {"distrito": "int", "barrio": "string", "valor": "double"}
    assert df.count() == 3


def test_exports_fail_on_nothing_written(spark, tmp_path):
    from sensorlake.plans.sinks import export_csv, export_parquet, load_summary
    df = spark.createDataFrame([(1, None), (2, "b")], "a int, b string")
    assert export_parquet(spark, df, str(tmp_path / "p")) == 2
    assert export_csv(spark, df, str(tmp_path / "c"), null_value="NA") == 2
    assert (tmp_path / "c").is_dir()
    with pytest.raises(RuntimeError):
        export_parquet(spark, df.where("false"), str(tmp_path / "empty"))
    row = load_summary(spark.createDataFrame([(dt.datetime(2025, 1, 1),), (None,)], "t timestamp"), "t").first()
    assert (row["filas"], row["ts_min"], row["ts_max"]) == (2, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1))


def test_rows_are_handed_on_before_they_fill_memory():
    batches, sizes = S._Batches(pa.schema([(name, pa.string()) for name in "abcdefghij"])), []
    tracemalloc.start()
    for i in range(50_000):
        full = batches.add(*[f"{i} {name}" for name in "abcdefghij"])
        sizes += [len(full)] if full is not None else []
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sizes) == 50_000 and peak < 2 ** 23


def test_zipped_member_is_read_as_a_stream():
    # Rows made up for the test, with line breaks in quotes, lone carriage returns, a Latin-1 byte and a blank line.
    content = b"a;b\r\n" + b'1;"x\n""y"""\r\n\n2\rz;\xf1;\xc3\xb1\n' * 100_000 + b"end\r"
    header, records = S.iter_table_text(content, "utf-8", ";")
    expected = hash(tuple(map(tuple, records)))
    archive = io.BytesIO(_zip({"no.txt": b"x", "m.CSV": content}))
    tracemalloc.start()
    name, stream, error = S.first_csv(archive)
    streamed, records = S.iter_table_stream(stream, "utf-8", ";")
    assert sum(1 for _ in records) == 200_001 and tracemalloc.get_traced_memory()[1] < len(content) / 2 + 2 ** 21
    tracemalloc.stop()
    again = S.iter_table_stream(S.first_csv(archive)[1], "utf-8", ";")[1]
    assert (name, error, streamed, hash(tuple(map(tuple, again)))) == ("m.CSV", None, header, expected)
    assert S.first_csv(io.BytesIO(b"PK"))[2] == "unreadable" and S.first_csv(io.BytesIO(_zip({"a": b""})))[2] == "no_csv"


@pytest.mark.parametrize("encoding", ["utf-8-sig", "utf-16", "latin-1"])
def test_stream_gives_the_rows_of_the_whole_text(encoding):
    content = ('a;ñ\r\n"x\r\n;y";2\rz\n\n' + "é;1\n" * 20_000).encode(encoding)
    whole, streamed = S.iter_table_text(content, encoding, ";"), S.iter_table_stream(io.BytesIO(content), encoding, ";")
    assert whole[0] == streamed[0] == ["a", "ñ"] and list(whole[1]) == list(streamed[1])
