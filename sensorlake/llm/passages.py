"""Removing passages that other documents already hold.

A repeated passage of at least a given number of words shows as windows of that length that
start in several documents: nodes at that depth of the suffix tree of all texts. The
suffixes are split into groups by a word run that each window chooses by its content alone, so
equal windows meet. A short notice that many documents hold draws the windows around it to one
group; such large groups are divided by the windows' own fingerprints. A group holds fingerprints
in document order and is read as a stream: the first document to show a window owns it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import texts, words_of

#: Words of the run by which a window chooses its group.
RUN = 8
#: Windows that a group should hold.
GROUP = 1 << 18
#: Words that are fingerprinted and compared at once.
CHUNK = 1 << 20

#: Odd multipliers of the rolling hashes, and their inverses modulo 2 ** 64.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

PARTS = "key long, doc_id long, start long, count long, prints binary"


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers from 0 to n - 1, modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of each stretch of ``values``, the same wherever it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64), len(values) + 1)[starts])


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def windows(pieces: list[list[bytes]], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, group, piece and start of every window of ``window`` words in ``pieces``."""
    data = np.frombuffer(b" ".join(b" ".join(p) for p in pieces) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.r_[0, ends[:-1] + 1]
    words = rolling(data.astype(np.uint64), starts, ends, BYTE_BASE) + mixed((ends - starts).astype(np.uint64))
    at = np.arange(len(words) - window + 1)
    prints = rolling(words, at, at + window, WORD_BASE)
    run = min(RUN, window)
    at = np.arange(len(words) - run + 1)
    groups = least_of(rolling(words, at, at + run, WORD_BASE), window - run + 1)
    sizes = np.array([len(p) for p in pieces])
    piece = np.repeat(np.arange(len(pieces)), sizes)
    start = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.flatnonzero(start[:len(prints)] + window <= sizes[piece[:len(prints)]])
    return prints[whole], groups[whole], piece[whole], start[whole]


def owned_before(groups: np.ndarray, prints: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same group and fingerprint."""
    order = np.lexsort((prints, groups))
    g, p, d = groups[order], prints[order], docs[order]
    first = np.flatnonzero(np.r_[True, (g[1:] != g[:-1]) | (p[1:] != p[:-1])]) if len(g) else np.array([], int)
    out = np.zeros(len(g), bool)
    if len(g):
        out[order] = d > np.repeat(np.minimum.reduceat(d, first), np.diff(np.r_[first, len(g)]))
    return out


def stretches(*columns: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and length of each run of rows that are equal in ``columns`` and consecutive in ``start``."""
    if not len(start):
        return np.array([], int), np.array([], int)
    new = np.r_[True, start[1:] != start[:-1] + 1]
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.r_[first, len(start)])


def _packed(prints: np.ndarray, first: np.ndarray, size: np.ndarray) -> pa.Array:
    """The runs' fingerprints as binary values, eight bytes each."""
    offsets = np.r_[first, first[-1:] + size[-1:]].astype(np.int32) * 8
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(prints.astype("<u8").tobytes())])


def _batch(key, doc, start, count, prints) -> pa.RecordBatch:
    arrays = [pa.array(np.asarray(c).astype(np.int64)) for c in (doc, start, count)]
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(key).view(np.int64)), *arrays, prints], ["key", "doc_id", "start", "count", "prints"])


def divided(groups: np.ndarray, prints: np.ndarray, large: np.ndarray) -> np.ndarray:
    """``groups``, with each one in ``large`` (sorted rows of group and number of parts) divided by fingerprint."""
    if not len(large):
        return groups
    at = np.minimum(np.searchsorted(large[:, 0], groups), len(large) - 1)
    return np.where(large[at, 0] == groups, mixed(groups ^ mixed(prints % large[at, 1])), groups)


def window_parts(docs: DataFrame, window: int, large: Broadcast | None) -> DataFrame:
    """Runs of windows by group, with the groups in ``large`` divided. Without ``large``, the runs to compare come undivided and without fingerprints."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows of each chunk by group. What a smaller document of the chunk owns is decided here and sent without fingerprints."""

        def chunk(ids: list[int], offsets: list[int], pieces: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
            prints, groups, piece, start = windows(pieces, window)
            doc, start = np.array(ids)[piece], np.array(offsets)[piece] + start
            later = owned_before(groups, prints, doc)
            if large is not None and later.any():
                first, size = stretches(doc[later], start=start[later])
                owner = doc[later][first]
                yield _batch(mixed(owner.astype(np.uint64)), owner, start[later][first], size, pa.nulls(len(first), pa.binary()))
            prints, groups, doc, start = (x[~later] for x in (prints, groups, doc, start))
            if large is not None:
                groups = divided(groups, prints, large.value)
            first, size = stretches(groups, doc, start=start)
            if len(first):
                yield _batch(groups[first], doc[first], start[first], size, pa.nulls(len(first), pa.binary()) if large is None else _packed(prints, first, size))

        ids, offsets, pieces, n = [], [], [], 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for i, text in texts(batch):
                words = words_of(text)
                if doc_ids[i] is None or len(words) < window:
                    continue
                for at in range(0, len(words) - window + 1, CHUNK):
                    piece = words[at:at + CHUNK + window - 1]
                    ids.append(doc_ids[i])
                    offsets.append(at)
                    pieces.append(piece)
                    n += len(piece)
                    if n >= CHUNK:
                        yield from chunk(ids, offsets, pieces)
                        ids, offsets, pieces, n = [], [], [], 0
        if pieces:
            yield from chunk(ids, offsets, pieces)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(split, PARTS)


def bounded_parts(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows by group, after groups of more than GROUP windows are counted and divided."""
    sizes = window_parts(docs, window, None).groupBy("key").agg(F.sum("count").alias("n")).where(F.col("n") > GROUP).collect()
    large = np.array(sorted((r.key % 2 ** 64, -(-r.n // GROUP)) for r in sizes), np.uint64).reshape(-1, 2)
    return window_parts(docs, window, docs.sparkSession.sparkContext.broadcast(large))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, start, count): runs of windows that also start in a document with a smaller doc_id."""

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by group and document, so the windows of a group seen so far are those that later ones are held against."""
        seen = [np.array([], np.uint64), np.array([], np.uint64), np.array([], np.int64)]
        for batch in batches:
            count, doc = np.asarray(batch.column("count")), np.asarray(batch.column("doc_id"))
            start, key = np.asarray(batch.column("start")), np.asarray(batch.column("key")).view(np.uint64)
            known = np.asarray(batch.column("prints").is_null())
            out = [(doc[known], start[known], count[known])]
            if not known.all():
                sizes = np.where(known, 0, count)
                prints = np.frombuffer(b"".join(x for x in batch.column("prints").to_pylist() if x), "<u8")
                groups, docs_of = np.repeat(key, sizes), np.repeat(doc, sizes)
                starts = np.repeat(start, sizes) + np.arange(len(prints)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                n = len(seen[0])
                columns = [np.r_[s, x] for s, x in zip(seen, (groups, prints, docs_of))]
                later = owned_before(*columns)
                found = later[n:]
                first, size = stretches(docs_of[found], start=starts[found])
                out.append((docs_of[found][first], starts[found][first], size))
                last = ~later & (columns[0] == groups[-1])
                seen = [c[last] for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["doc_id", "start", "count"])

    return bounded_parts(docs, window).repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(judge, "doc_id long, start long, count long")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row of ``docs`` (doc_id, text).

    A word is a run of characters other than ASCII white space. Words go if a window of
    ``window`` consecutive words covers them that also starts in a document with a smaller
    doc_id. All windows are judged on the texts as given. ``text`` has the kept words joined
    by single spaces. A null text has no words. Rows without a doc_id lose and own nothing;
    rows that repeat a doc_id don't count against each other. Other columns are ignored.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs").to_pylist()
            out = []
            for i, text in texts(batch):
                words = words_of(text)
                gone = np.zeros(len(words) + 1, np.int64)
                for run in runs[i] or ():
                    gone[run["start"]] += 1
                    gone[run["start"] + run["count"] + window - 1] -= 1
                kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
                text = b" ".join(words if len(kept) == len(words) else [words[k] for k in kept])
                out.append((text, len(words), len(words) - len(kept)))
            if out:
                kinds = (pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*out), kinds)]],
                                                 ["doc_id", "text", "n_words", "n_removed"])

    runs = repeated_windows(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return own.join(runs.hint("shuffle_hash"), "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
