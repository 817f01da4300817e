"""Vectors compressed to one byte for each of a few equal parts, in exact integer arithmetic.

Each part position has a codebook, and a part's code is the place of its nearest entry. The
distinct parts of a position form a trie by their leading components. It is walked depth first:
the distances to all entries over a common prefix are added up once and shared by all parts
below, and a leaf only adds its own remaining components before it takes the nearest entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import stored

#: Steps that a component of 1.0 is divided into, and the greatest number of steps.
STEPS, MOST = 1024, 2 ** 24
#: Parts whose trie is walked at once, and leaves whose distances are held at once.
TRIE, LEAVES = 65_536, 4096

CODES = "vec_id long, label string, code string, error long"


def remaining(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of every part to every entry, exact for whole numbers."""
    greatest = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0))
    if 4 * int(greatest) ** 2 * parts.shape[1] < 2 ** 53:  # exact in doubles, which multiply faster
        parts, book = parts.astype(np.float64), book.astype(np.float64)
    return ((parts * parts).sum(axis=1)[:, None] - 2 * (parts @ book.T) + (book * book).sum(axis=1)).astype(np.int64)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry, squared distance) for each of ``parts``, sorted rows without repeats; ties go to the first entry."""
    entry, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    nodes = [(0, len(parts), 0, np.zeros(len(book), np.int64))] if len(parts) else []
    while nodes:
        low, high, depth, shared = nodes.pop()
        value = parts[low:high, depth]
        starts = np.r_[0, np.flatnonzero(np.diff(value)) + 1]
        ends = np.r_[starts[1:], high - low]
        alone = ends - starts == 1
        leaves = low + starts[alone]
        for at in (leaves[i:i + LEAVES] for i in range(0, len(leaves), LEAVES)):
            distance = shared + remaining(parts[at, depth:], book[:, depth:])
            entry[at] = distance.argmin(axis=1)
            error[at] = distance.min(axis=1)
        for start, end in zip(starts[~alone][::-1], ends[~alone][::-1]):
            nodes.append((low + start, low + end, depth + 1, shared + (value[start] - book[:, depth]) ** 2))
    return entry, error


def distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct rows of ``parts``, and each row's place among them."""
    order = np.lexsort(parts.T[::-1])
    new = np.r_[True, (parts[order][1:] != parts[order][:-1]).any(axis=1)]
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return parts[order][new], place


def rows_of(column: pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as rows."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def gathered(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Batches put together to tables of at least ``rows`` rows, but for the last."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def whole_steps(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, steps) for vectors without null or non-finite components, all as long as that of the smallest vec_id."""
    doubles = F.col("embedding").cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(doubles, lambda x: F.floor(F.greatest(F.lit(-MOST), F.least(F.lit(MOST), x * STEPS))).cast("int"))
    found = stored(vectors.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), steps.alias("steps")), "steps")
    first = found.orderBy("vec_id", "steps").first()
    return found.where(F.size("steps") == (len(first["steps"]) if first else 0))


def distinct_parts(vectors: DataFrame, cuts: list[tuple[int, int]]) -> DataFrame:
    """(place, part, copies): every distinct part of each position once, in order within each file."""
    parts = F.array(*[F.slice("steps", start + 1, end - start) for start, end in cuts])
    return stored(vectors.select(F.posexplode(parts).alias("place", "part")).groupBy("place", "part")
                  .agg(F.count("*").alias("copies")).sortWithinPartitions("place", "part"), "parts")


def moved(parts: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """``books`` with each entry moved to the mean, rounded down, of the parts nearest to it; unused entries stay."""

    def weigh(batches):
        sums = [np.zeros_like(book) for book in books]
        used = [np.zeros(len(book), np.int64) for book in books]
        for table in gathered(batches, TRIE):
            places, copies = table["place"].to_numpy(), table["copies"].to_numpy()
            for place in np.unique(places):
                here = places == place
                rows, at = distinct(rows_of(table["part"].filter(pa.array(here))))
                weight = np.zeros(len(rows), np.int64)
                np.add.at(weight, at, copies[here])
                entry, _ = nearest_entries(rows, books[place])
                np.add.at(sums[place], entry, rows * weight[:, None])
                np.add.at(used[place], entry, weight)
        for place, count in enumerate(used):
            at = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict({
                "place": np.full(len(at), place, np.int32), "entry": at.astype(np.int32), "copies": count[at],
                "sums": pa.array(sums[place][at].tolist(), pa.list_(pa.int64()))})

    width = max(book.shape[1] for book in books)
    total = (parts.mapInArrow(weigh, "place int, entry int, copies long, sums array<long>").groupBy("place", "entry")
             .agg(F.sum("copies").alias("copies"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums")))
    books = [book.copy() for book in books]
    for row in total.collect():  # one row an entry
        book = books[row["place"]]
        book[row["entry"]] = np.array(row["sums"][:book.shape[1]], np.int64) // row["copies"]
    return books


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """One codebook for each of ``parts`` positions of ``vectors`` (from `whole_steps`), fitted on all of them.

    The parts of the smallest vec_ids are the first entries. Each round assigns every part to its
    nearest entry and moves the entries to the middle of their parts. The last positions have one
    component less if a vector can't be cut evenly; one with fewer components than ``parts`` has
    a position for each. Without vectors the codebooks are empty.
    """
    first = np.array([row["steps"] for row in vectors.orderBy("vec_id", "steps").select("steps").limit(entries).collect()], np.int64)
    if not len(first):
        return [np.zeros((0, 0), np.int64)] * parts
    books = np.array_split(first, min(parts, first.shape[1]), axis=1)
    ends = np.cumsum([book.shape[1] for book in books]).tolist()
    found = distinct_parts(vectors, list(zip([0, *ends], ends)))
    for _ in range(rounds):
        books = moved(found, books)
    return books


def encode(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """(vec_id, label, code, error) for each of ``vectors`` (from `whole_steps`): two hex digits for each part's entry."""
    ends = np.cumsum([book.shape[1] for book in books])

    def codes(batches):
        for table in gathered(batches, TRIE // 4):
            steps, chosen, error = rows_of(table["steps"]), [], 0
            for end, book in zip(ends, books):
                rows, at = distinct(steps[:, end - book.shape[1]:end])
                entry, distance = nearest_entries(rows, book)
                chosen.append(entry[at])
                error = error + distance[at]
            code = [bytes(row).hex() for row in np.stack(chosen, axis=1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [table["vec_id"].combine_chunks(), table["label"].combine_chunks(), pa.array(code), pa.array(error)], ["vec_id", "label", "code", "error"])

    return vectors.mapInArrow(codes, CODES)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` (vec_id, embedding, label) as (vec_id, label, code, error, label_error), and the codebooks that read the codes.

    Components count in steps of 1/1024, rounded down; those beyond 16,384 count as 16,384.
    ``error`` is the squared distance, in steps, between a vector and what its code stands for;
    ``label_error`` is its sum over all rows of the label, null labels together.

    Rows with a null vec_id, and vectors that are null, empty or hold null or non-finite
    components, are left out, as are vectors of another length than that of the smallest vec_id.
    Repeated rows each have their code and each weigh in the codebooks. An empty table gives an
    empty result and empty codebooks. Other columns are ignored.
    """
    kept = whole_steps(vectors)
    books = fit_codebooks(kept, parts, entries, rounds)
    coded = stored(encode(kept, books), "codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    joined = coded.alias("c").join(errors.alias("e"), F.col("c.label").eqNullSafe(F.col("e.label")))
    return joined.select("c.*", "e.label_error"), books
