"""Nearest neighbours by cosine, found with randomly rotated one-bit codes.

A vector is padded, rotated at random and reduced to the signs of its coordinates, with one
number that corrects for what the signs lose. A query's inner product with a vector can be
estimated from that code within a known error. Only vectors whose estimate leaves them a chance
to be among the nearest are compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.vectors import matrix, unit, usable

#: Bits of a code for each dimension of the vectors.
BITS = 4
#: Errors of an estimate, in standard deviations, that are allowed for.
SURE = 4.0
#: Vectors, and queries, that meet in one block.
BLOCK, QUERIES = 4096, 2048

FOUND = "query_id long, vec_id long, score double"


def rotation(dims: int, seed: int = 11) -> np.ndarray:
    """The first ``dims`` rows of a random rotation of BITS times as many dimensions, for vectors padded with zeros."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((BITS * dims, BITS * dims)))[0][:dims]


def encode(units: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and each vector's inner product with its code."""
    turned = units @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])


def nearest_in_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest of ``rows`` for each query, ties to smaller ids."""
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of a query other than themselves.
    order = np.lexsort((ids, *rows.T))
    same = np.r_[False, (rows[order][1:] == rows[order][:-1]).all(axis=1)]
    place = np.arange(len(ids)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(ids))))
    order = np.sort(order[place <= k])
    ids, rows = ids[order], rows[order]

    turn = rotation(rows.shape[1])
    bits = turn.shape[1]
    packed, fit = encode(unit(rows), turn)
    error = SURE * np.sqrt(np.maximum(0, 1 - fit * fit) / (bits - 1)) / fit
    signs = np.unpackbits(packed, axis=1, count=bits).astype(np.float32) * 2 - 1
    guesses = ((unit(queries) @ turn).astype(np.float32) / np.sqrt(np.float32(bits))) @ signs.T / fit.astype(np.float32)
    lengths, out = np.sqrt((rows * rows).sum(axis=1)), []
    for query_id, query, guess in zip(query_ids, queries, guesses):
        length = np.sqrt((query * query).sum())
        score = lambda at: (rows[at] * query).sum(axis=1) / (lengths[at] * length)
        guess = np.where(ids == query_id, -np.inf, guess)
        likely = np.argpartition(-guess, min(4 * k, len(ids) - 1))[:4 * k]
        likely = likely[ids[likely] != query_id]
        if not len(likely):
            continue
        # The k-th best of some exact scores is a bar that the k nearest all reach.
        bar = np.sort(score(likely))[::-1][k - 1] if len(likely) >= k else -np.inf
        chosen = np.flatnonzero((guess + error >= bar - 1e-6) & (ids != query_id))
        chosen = np.union1d(chosen, likely)
        exact = score(chosen)
        best = np.lexsort((ids[chosen], -exact))[:k]
        out += [(int(query_id), int(ids[chosen[b]]), float(exact[b])) for b in best]
    return out


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each vector that ``queries`` selects, the ``k`` others with the largest cosine.

    ``vectors`` has vec_id and embedding. Ties go to the smaller vec_id; ``rank`` counts from 1.
    Vectors that are null, empty, zero or hold null or non-finite components take no part, nor
    do null vec_ids. A repeated vec_id counts once, with its smallest vector. Vectors of
    different lengths aren't compared. Other columns are ignored.

    Blocks of queries meet blocks of vectors, so memory doesn't grow with either.
    """
    rows = (vectors.select(F.col("vec_id").cast("long"), usable(F.col("embedding")).alias("vector"), queries.alias("asks"))
            .where("vec_id is not null and vector is not null")
            .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")).withColumn("dims", F.size("vector")))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, asked = max(1, -(-total // BLOCK)), max(1, -(-asking // QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("ask", every(asked))
    asks = rows.where("asks").withColumn("ask", F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(asked)).cast("int")).withColumn("part", every(parts))

    def compare(left, right):
        import pandas as pd

        found = []
        if len(left) and len(right):
            found = nearest_in_block(left["vec_id"].to_numpy(), matrix(left["vector"]), right["vec_id"].to_numpy(), matrix(right["vector"]), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ("part", "ask", "dims")
    found = held.groupBy(*keys).cogroup(asks.groupBy(*keys)).applyInPandas(compare, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
