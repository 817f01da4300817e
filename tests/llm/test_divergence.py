"""The audit of sources against the same question in SQL, on stored and on made-up documents."""

from __future__ import annotations

import random

import duckdb
import pandas as pd
import pytest

from sensorlake.llm import divergence, queries

DOCS = "doc_id long, text string, lang string, source string, term string"
COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def by_sql(documents) -> list[tuple]:
    con = duckdb.connect()
    con.register("documents", documents) if isinstance(documents, pd.DataFrame) else con.execute(f"CREATE VIEW documents AS FROM '{documents}'")
    return sorted(con.execute(queries.SOURCE_DIVERGENCE_SQL).fetchall())


def made_documents(n=600):
    """Made-up texts whose terms stand in several chunks each, with odd rows."""
    rng = random.Random(3)
    stems = ["ab", "Éa", "cde", "ñ", "x", "日本", "zz", "Q"] + [f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    forms = ["{}", "({})", "{},", "{}-{}", "{}1", "2{}", "{} {}", "!{}?"]
    rows = []
    for i in range(n):
        words = [rng.choice(forms).replace("{}", rng.choice(stems) if rng.random() < 0.5 else stems[i % 9]) for _ in range(rng.randint(0, 6))]
        rows.append((i, rng.choice([" ", "\n", "\t\x0b"]).join(words), rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "b", "é", None, ""]), "x"))
    long = ",".join(rng.choice(stems) for _ in range(5000))
    odd = [(n, None, "en", "a", "x"), (n, None, "en", "a", "x"), (n + 1, long, "en", "b", "x"), (n + 2, "lone", "xx", "a", "x"),
           (n + 3, " \n", "xx", "b", "x"), (n + 4, "the " * 3000, "de", "a", "x")]
    return rows + odd


@pytest.mark.parametrize("block", [2 ** 25, 300])
def test_made_documents(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    rows = made_documents()
    found = divergence.audit_sources(spark.createDataFrame(rows, DOCS).repartition(6))
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == by_sql(pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source", "term"]))


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_documents(spark, data_root, size):
    folder = f"{data_root}/{size}"
    assert sorted(map(tuple, queries.audited_sources(spark, folder).collect())) == by_sql(f"{folder}/documents.parquet")
