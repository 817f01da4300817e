"""Vector compression against a plain statement of the same rule over all distances."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from sensorlake.llm import queries, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """{vec_id: (code, error)} and all entries' components, by comparing every part with every entry."""
    rows = sorted((i, v) for i, v, *_ in rows if v and all(x is not None and np.isfinite(x) for x in v))
    rows = [(i, v) for i, v in rows if len(v) == len(rows[0][1])]
    steps = np.array([[int(np.floor(np.float64(x) * 1024)) for x in v] for _, v in rows])
    codes, numbers = [], []
    for part in np.array_split(steps, parts, axis=1):
        book = part[:entries].copy()
        for n in range(rounds + 1):
            distance = ((part[:, None] - book) ** 2).sum(axis=2)
            near = distance.argmin(axis=1)
            if n < rounds:
                for e in set(near.tolist()):
                    book[e] = part[near == e].sum(axis=0) // (near == e).sum()
        codes.append((near, distance.min(axis=1)))
        numbers += book.flatten().tolist()
    return {i: ("".join(f"{c[n]:02x}" for c, _ in codes), int(sum(e[n] for _, e in codes))) for n, (i, _) in enumerate(rows)}, numbers


def made_vectors(n, dims, scale=1.0, seed=4):
    """Made-up vectors with many common prefixes, exact copies and odd rows."""
    rng = np.random.default_rng(seed)
    rows = scale * rng.standard_normal((n, dims))
    rows[::3, :dims // 8] = rows[0, :dims // 8]
    rows[n // 2:n // 2 + n // 5] = rows[7]
    odd = [None, [], [None] * dims, [float("nan")] * dims, [float("-inf")] * dims, [0.5], [0.0] * dims]
    vectors = [np.float32(r).tolist() for r in rows] + odd
    order = rng.permutation(len(vectors)).tolist()
    least = next(i for i in order if len(vectors[i] or []) == dims and vectors[i][0] is not None and np.isfinite(vectors[i][0]))
    order.remove(least)
    return [(i, vectors[at], None if i % 7 == 0 else i % 3, "x") for i, at in enumerate([least, *order])]


@pytest.mark.parametrize("n, dims, scale, trie", [(700, 16, 0.2, 65_536), (700, 16, 0.2, 50), (60, 16, 0.2, 65_536), (400, 10, 3000.0, 65_536)])
def test_compressed_vectors(spark, monkeypatch, n, dims, scale, trie):
    monkeypatch.setattr(vector_codes, "TRIE", trie)
    rows = made_vectors(n, dims, scale)
    want, numbers = plain_codes(rows)
    found, books = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(5))
    got = {r.vec_id: r for r in found.collect()}
    assert {i: (r.code, r.error) for i, r in got.items()} == want
    assert [x for book in books for x in book.flatten().tolist()] == numbers
    sums = {}
    for i, _, label, _ in rows:
        if i in want:
            sums[label] = sums.get(label, 0) + want[i][1]
    assert {i: r.label_error for i, r in got.items()} == {i: sums[rows[i][2]] for i in want}


def test_trie_equals_all_distances():
    rng = np.random.default_rng(9)
    parts, _ = vector_codes.distinct(rng.integers(-2, 3, (3000, 6)))
    book = rng.integers(-2, 3, (40, 6))
    distance = ((parts[:, None] - book) ** 2).sum(axis=2)
    entry, error = vector_codes.nearest_entries(parts, book)
    assert (entry == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


@pytest.mark.parametrize("rows", [[], [(1, None, 1, "x"), (2, [], None, "x")], [(None, [1.0], 1, "x")]])
def test_nothing_to_compress(spark, rows):
    found, books = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS))
    assert found.collect() == [] and not sum(book.size for book in books)


def test_repeated_rows_and_short_vectors(spark):
    rows = [(5, [0.5, -0.25], 1, "x"), (5, [0.5, -0.25], 1, "x"), (6, [0.5, -0.26], 1, "x")]
    found, books = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS))
    assert sorted((r.vec_id, r.code, r.error) for r in found.collect()) == [(5, "0000", 0), (5, "0000", 0), (6, "0002", 0)]
    assert [book.tolist() for book in books] == [[[512], [512], [512]], [[-256], [-256], [-267]]]


def test_stored_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, numbers = plain_codes(rows)
    got = queries.compressed_embeddings(spark, folder).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()}
