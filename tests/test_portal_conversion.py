"""The portal conversion from discovery to tables, on pages and files made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sensorlake.plans import portal as po
from sensorlake.sources import files as S
from tests.test_files import LISTING, _zip
from tests.test_portal import PAGE_SCHEMA, T0, _page

GOOD = b"n;t\n1;x\n2;\n"


@pytest.fixture
def portal(spark, tmp_path):
    """A portal with a CSV file, good, partly damaged, empty and unreadable ZIPs, a missing file and a dead link."""
    damaged = bytearray(_zip({"a.csv": GOOD, "b.csv": b"n;t\n3;y\n"}))
    damaged[damaged.index(b"b.csv") + 6] ^= 255  # one stored byte of the second member
    files = {"one.csv": GOOD, "good.zip": _zip({"x/a.csv": GOOD, "x/a.CSV": b"n\n5\n"}), "part.zip": bytes(damaged), "none.zip": _zip({"readme.txt": b"x"}), "bad.zip": b"PK"}
    rows = {
        "catalog_lines": spark.createDataFrame([(1, "no address")], "line_no bigint, text string"),
        "portal_pages": spark.createDataFrame([
            _page("http://h/", [(f"/{name}", name) for name in [*files, "gone.csv", "dead.csv"]] + [("/sub", "sub"), ("mailto:a@h", "mail")]),
            _page("http://h/sub", []), _page("http://h/orphan", []), _page("http://other/page", [])], PAGE_SCHEMA),
        "resource_probes": spark.createDataFrame([("http://h/dead.csv", T0, 200, "", 1), ("http://h/dead.csv", T0 + dt.timedelta(1), 404, "", 1), ("http://h/one.csv", T0, 200, "", 1)],
                                                 "url string, checked_at timestamp, http_status int, content_type string, content_length bigint"),
        "landed_files": spark.createDataFrame([(f"landing/h/{name}", T0, len(data), data) for name, data in files.items()], LISTING)}
    for name, df in rows.items():
        df.write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    return str(tmp_path / "in")


def test_orphans_and_broken_links(spark, portal):
    assert {r["url"] for r in po.portal_unreachable_pages_job(spark, portal).collect()} == {"http://h/orphan"}
    assert [(r["src"], r["url"], r["http_status"]) for r in po.broken_resource_links_job(spark, portal).collect()] == [("http://h/", "http://h/dead.csv", 404)]


def test_first_attempt_that_reads_is_chosen(spark):
    # Bytes that UTF-16 was detected for but that end in half a character; Latin-1 is the first encoding that reads them.
    odd = b"\xff\xfea\x00;\x00b\x00\n"
    df = spark.createDataFrame([("odd.csv", T0, len(odd), odd)], LISTING)
    row = S.choose_read_options(S.csv_sources(df)).first()
    assert (row["detected_encoding"], row["encoding"], row["sep"], row["attempt"]) == ("utf-16", "latin-1", ";", 6)
