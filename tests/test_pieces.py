"""CSV files cut into pieces give the rows of the whole file. All files here are made up for the tests."""

from __future__ import annotations

import json
import random
import uuid

import pytest

from sensorlake.operators import conversion as C
from sensorlake.sources import files as S
from sensorlake.sources.pieces import source_pieces, stored_pieces
from tests.test_files import listing


def odd_csv(rows=300, seed=5, encoding="utf-8", end="\r\n"):
    """Quoted line breaks and delimiters, doubled and stray quotes, lone carriage returns, short, long and blank lines."""
    rng = random.Random(seed)
    cells = ["", "1", "x", '5" pipe', '"a\r\nb;c\n"', '"""q"""', '"x;y"', '""', "año", "lone\rreturn", '"end"tail', '"' + "long\n" * 40 + '"', "NA"]
    lines = ['"id\nno";text;id'] + [";".join(rng.choice(cells) for _ in range(rng.choice([1, 2, 3, 3, 3, 3, 4]))) for _ in range(rows)]
    return ("\n \n" + end.join(lines)).encode(encoding)


def whole_rows(content):
    encoding, sep = S.profile_bytes(content)
    header, records = S.read_table_text(content, encoding, sep)
    return header, [[v or None for v in r] + [None] * (len(header) - len(r)) for r in records if len(r) <= len(header)]


FILES = {"crlf.csv": odd_csv(), "lf.csv": odd_csv(seed=6, end="\n"), "latin.CSV": odd_csv(seed=7, encoding="latin-1"), "bom.csv": odd_csv(seed=8, encoding="utf-8-sig"),
         "wide.csv": odd_csv(seed=9, encoding="utf-16"), "head.csv": b"a;b", "open.csv": b'a;b\n1;2\n3;"never\nclosed', "empty.csv": b"", "blank.csv": b"\n \n"}


@pytest.mark.parametrize("size", [1, 37, 500, 2 ** 26])
@pytest.mark.parametrize("stored", [False, True])
def test_pieces_hold_the_rows_of_the_file(spark, tmp_path, monkeypatch, size, stored):
    if stored:
        monkeypatch.setattr("sensorlake.sources.pieces.BEYOND", 16)
        files = {name: data for name, data in FILES.items() if data and (size > 1 or len(data) < 100)}
        for name, data in files.items():
            (tmp_path / name).write_bytes(data)
        pieces = stored_pieces(spark, str(tmp_path), size)
    else:
        files = FILES
        pieces = source_pieces(S.csv_sources(listing(spark, files)), size)
    got = {}
    for p in sorted(pieces.collect(), key=lambda p: p["piece"]):
        header, rows = got.setdefault(p["path"].rsplit("/", 1)[-1], (p["columns"], []))
        rows += [r for columns in C.row_groups(p.asDict(), 7) for r in map(list, zip(*columns))] if header else []
    assert got == {name: whole_rows(data) for name, data in files.items()}


def test_lone_return_stays_in_its_field():
    assert S.read_table_text(b"a;b\n1\rx;2\r\n3;4", "utf-8", ";") == (["a", "b"], [["1\rx", "2"], ["3", "4"]])


def test_sources_with_one_name_have_folders_of_their_own(spark, tmp_path):
    files = {f"landing/{i}/data.csv": b"n\n%d\n" % i for i in range(20)}
    rows = C.convert_sources(spark, S.csv_sources(listing(spark, files)), str(tmp_path / "out")).collect()
    assert len({r["dataset_path"] for r in rows}) == 20
    assert {r["path"]: spark.read.parquet(r["dataset_path"]).first()[0] for r in rows} == {f"landing/{i}/data.csv": i for i in range(20)}
