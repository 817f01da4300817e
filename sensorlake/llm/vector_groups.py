"""Near-duplicate embedding vectors, compared within cells of similar direction.

Spherical k-means, fitted on a sample, gives cells. Each vector lives in the cell of its nearest
centre and also visits every cell where a near duplicate of it can live. Large cells are cut
into blocks, and blocks are compared in pairs, so a cell full of copies spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import stored
from sensorlake.llm.components import connected_components
from sensorlake.llm.vectors import matrix, unit, usable

#: Vectors that k-means is fitted on, at most.
SAMPLE = 20_000
#: Vectors of one label that a cell should hold, and that a block holds.
CELL, BLOCK = 8192, 2048


def spherical_kmeans(rows: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """``k`` centres of unit length for ``rows`` of unit length."""
    centres = rows[np.random.default_rng(seed).choice(len(rows), k, replace=False)]
    for _ in range(rounds):
        cell = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, rows)
        length = np.sqrt((sums * sums).sum(axis=1))[:, None]
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def cells_of(rows: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, whether it lives there). Visits go to smaller cell numbers only, so that each pair meets once.

    If x lives nearer to centre a and y nearer to centre b, x (a - b) is at most (x - y) (a - b), thus at most
    the greatest distance of near duplicates times that of the centres. No link across cells is missed.
    """
    near = rows @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[home]
    reach = np.sqrt(2 - 2 * least) * apart + 1e-9
    at = np.arange(len(rows))
    visits = (near[at, home][:, None] - near <= reach) & (np.arange(len(centres)) < home[:, None])
    row, cell = np.nonzero(visits)
    return np.r_[at, row], np.r_[home, cell], np.r_[np.ones(len(rows), bool), np.zeros(len(row), bool)]


def compare_blocks(left: dict, right: dict, same: bool, least: float) -> list[np.ndarray]:
    """Ids, links and the smallest id that links within these two blocks reach. Two visitors of a cell aren't compared there."""
    close = left["rows"] @ right["rows"].T >= least
    close &= left["home"][:, None] | right["home"]
    if same:
        np.fill_diagonal(close, False)
    links = [close @ right["copies"]] if same else [close @ right["copies"], left["copies"] @ close]
    a, b = np.nonzero(close)
    roots = [left["ids"].copy(), left["ids"].copy() if same else right["ids"].copy()]
    while len(a):
        before = roots[0].sum() + roots[1].sum()
        low = np.minimum(roots[0][a], roots[1][b])
        np.minimum.at(roots[0], a, low)
        np.minimum.at(roots[1], b, low)
        if same:
            roots = [np.minimum(*roots)] * 2
        if roots[0].sum() + roots[1].sum() == before:
            break
    ids = [left["ids"]] if same else [left["ids"], right["ids"]]
    return [np.concatenate(x) for x in (ids, links, roots[:len(ids)])]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two rows are linked if their labels are equal and the cosine of their vectors is at least
    ``least``. ``n_links`` counts the other rows a row is linked with, ``component_id`` is the
    smallest vec_id that links reach, and ``kept`` marks that row. Vectors that are null, empty,
    zero or hold null or non-finite components, and rows with a null label or vec_id, link with
    nothing; nor do vectors of different lengths. Other columns are ignored.
    """
    named = stored(vectors.select(F.col("vec_id").cast("long"), "label", F.when(F.col("vec_id").isNotNull() & F.col("label").isNotNull(), usable(F.col("embedding"))).alias("vector"))
                   .withColumn("same", F.md5(F.to_binary(F.array_join(F.transform("vector", lambda x: F.hex(F.xxhash64(x))), "-"), F.lit("utf-8")))), "vectors")
    # Equal vectors of a label are compared as one; the smallest id stands for them.
    kinds = stored(named.where("vector is not null").groupBy("label", "same").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("vector").alias("vector")), "kinds")
    most = kinds.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    dims = F.size("vector")
    sample = kinds.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()["vector"].tolist() if most > CELL else []
    centres = {}
    for n in {len(v) for v in sample}:
        rows = unit(np.array([v for v in sample if len(v) == n]))
        centres[n] = spherical_kmeans(rows, min(-(-most // CELL), max(1, len(rows) // 8)))
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("dims"))
            for n in np.unique(sizes):
                some = batch.filter(pa.array(sizes == n))
                rows = unit(np.asarray(some.column("vector").flatten()).reshape(-1, n))
                row, cell, home = cells_of(rows, shared.value.get(int(n), np.ones((1, n)) / np.sqrt(n)), least)
                picked = some.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(cell.astype(np.int32)), pa.array(home)],
                                                 ["label", "id", "copies", "vector", "dims", "cell", "home"])

    label_type = dict(kinds.dtypes)["label"]
    placed = stored(kinds.select("label", "id", "copies", "vector", dims.alias("dims")).mapInArrow(
        place, f"label {label_type}, id long, copies long, vector array<double>, dims int, cell int, home boolean"), "cells")
    keys = ["label", "dims", "cell"]
    # Visitors have blocks of their own, after those of a cell's residents, as two visitors aren't compared.
    blocks = placed.groupBy(*keys).agg(*(F.ceil(F.count_if(who) / BLOCK).cast("int").alias(name) for who, name in ((F.col("home"), "lived"), (~F.col("home"), "visited"))))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("home"), F.col("lived")).otherwise(F.col("visited"))) + F.when(F.col("home"), 0).otherwise(F.col("lived"))
    others = F.col("lived") + F.when(F.col("home"), F.col("visited")).otherwise(0)
    dealt = (placed.join(blocks, keys).where("lived > 0").withColumn("block", own.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
             .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))

    def compare(rows):
        import pandas as pd

        def side(some) -> dict:
            return {"rows": unit(matrix(some["vector"])), "ids": some["id"].to_numpy(), "copies": some["copies"].to_numpy(), "home": some["home"].to_numpy(bool)}

        first, second = rows["first"].iat[0], rows["second"].iat[0]
        left, right = rows[rows["block"] == first], rows[rows["block"] == second]
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
        left = side(left)
        return pd.DataFrame(dict(zip(("id", "links", "root"), compare_blocks(left, left if first == second else side(right), first == second, least))))

    found = stored(dealt.select(*keys, "first", "second", "block", "id", "copies", "vector", "home")
                   .groupBy(*keys, "first", "second").applyInPandas(compare, "id long, links long, root long"), "links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    judged = (kinds.select("label", "same", "id", "copies").join(links, "id", "left").join(roots, "id", "left")
              .select(F.col("label").alias("l"), F.col("same").alias("s"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "id").alias("component_id")))
    return (named.join(judged, (F.col("label") == F.col("l")) & (F.col("same") == F.col("s")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
