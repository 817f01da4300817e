"""Column functions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import (clean_text, decimal_comma, file_name_for_url, parquet_name_for, parse_history_time,
                                  resource_format, to_key, to_number, to_utc_timestamp)
from sensorlake.operators.realtime import marker_label, marker_radius


def _values(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    assert _values(spark, ["\t a\n", None, "  ", "Ñandú"], clean_text) == ["a", "", "", "Ñandú"]


def test_to_number(spark):
    got = _values(spark, ["12", "1e3", "", "1,5", "12d", "NaN", " 7.5\n", "-0.25", "inf", None], to_number)
    assert got == [12.0, 1000.0, None, None, None, None, 7.5, -0.25, None, None]


def test_decimal_comma(spark):
    assert _values(spark, ["440123,5", "1.234,5", "12"], decimal_comma) == [440123.5, None, 12.0]


def test_to_key(spark):
    assert _values(spark, ["3409", " 3409\n", "3409.0", "3409.5", "x", "99999999999999999999"], to_key) == \
        [3409, 3409, 3409, None, None, None]


def test_to_utc_timestamp(spark):
    got = _values(spark, ["2025-07-01T08:05:00+02:00", "2025-07-01 06:05:00", "2025-07-01T06:05:00Z", "soon",
                          "2025-07-01", ""], to_utc_timestamp)
    assert got[:3] == [dt.datetime(2025, 7, 1, 6, 5)] * 3
    assert got[3:] == [None, None, None]


def test_history_time_formats(spark):
    values = ["2025-07-01 08:05:00", "01/07/2025 08:05:00", "2025/07/01 08:05:00", "2025-07-01T08:05:00",
              "1/7/2025 8:05:00", "01/07/2025", "2025-07-01", "31/02/2025", "2025-07-01 08:05:00.000", "", None]
    got = _values(spark, values, parse_history_time)
    assert got[:5] == [dt.datetime(2025, 7, 1, 8, 5)] * 5
    assert got[5] == dt.datetime(2025, 7, 1)
    assert got[6:] == [None] * 5


def test_marker_radius(spark):
    assert _values(spark, [50.0, 650.0, 5000.0, None], marker_radius, "double") == [3.0, 6.5, 10.0, None]


def test_marker_label(spark):
    df = spark.createDataFrame([(3409, dt.datetime(2025, 8, 1, 6, 5), 424.0, None, "Calle")],
                               "i bigint, t timestamp, f double, o double, d string")
    label = df.select(marker_label(F.col("i"), F.col("t"), F.col("f"), F.col("o"), F.col("d"))).first()[0]
    assert label == ("<b>idelem:</b> 3409<br><b>hora:</b> 2025-08-01 06:05:00<br><b>intensidad:</b> 424"
                     "<br><b>ocupación:</b> NA<br><b>punto:</b> Calle")


@pytest.mark.parametrize("url,fmt", [("http://h/a.CSV", "CSV"), ("http://h/a.csv?v=1", "CSV"), ("http://h/a.zip", "ZIP"),
                                     ("http://h/a.csv#top", "UNKNOWN"), ("http://h/a.csv.gz", "UNKNOWN")])
def test_resource_format(spark, url, fmt):
    assert _values(spark, [url], resource_format) == [fmt]


def test_resource_names(spark):
    df = spark.createDataFrame([("http://h/año 2025.csv?x=1",), ("http://h/dir/",), ("http://h/a/data.zip",),
                                ("http://h/x/informe",)], "url string")
    fmt = resource_format("url")
    rows = df.select(file_name_for_url("url", fmt).alias("f")).select("f", parquet_name_for("f")).collect()
    assert [tuple(r) for r in rows] == [("año_2025.csv", "año_2025.parquet"), ("recurso", "recurso.parquet"),
                                        ("data.zip", "data.zip.parquet"), ("informe", "informe.parquet")]
