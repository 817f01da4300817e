"""Near-duplicate documents by SimHash: 64-bit fingerprints of word shingles that differ in few bits.

Links are found by meeting in the middle. Every distinct fingerprint emits all its variants
within half the allowed distance. Two fingerprints within the distance share at least one
variant, so a shuffle on variants brings them together, and their real distance is then
checked. For an odd distance the bits are cut into parts, and each variant leaves out one part:
some part holds at least one differing bit, so an even distance remains for the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import by_key, spread, stored, texts, words_of
from sensorlake.llm.components import connected_components

#: xxHash seed of the shingle hashes.
SEED = 42
#: Parts the bits are cut into when the allowed distance is odd.
PARTS = 3
#: Shingles whose bits are counted at once.
CHUNK = 1 << 15
#: Members of a variant's group up to which each is compared with all following ones directly.
DIRECT = 8


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of ``text``: a bit is set if it is set in over half of the shingle hashes.

    A-Z are lower-cased; a text with fewer words than ``shingle`` is one shingle, one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = words_of(text)
    if not words:
        return 0
    joined = b" ".join(words).lower()
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(joined)]
    count = max(1, len(words) - shingle + 1)
    starts, ends = starts[:count].tolist(), ends[min(shingle, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, count, CHUNK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at:at + CHUNK], ends[at:at + CHUNK])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint's 64 bits are held in a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle) for _, text in texts(batch)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def variant_masks(max_bits: int) -> list[tuple[int, np.ndarray]]:
    """(bits left out, flips) pairs; a fingerprint's variants are itself without those bits, with each flip applied."""
    parts = PARTS if max_bits % 2 else 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    out = []
    for low, high in zip(cuts, cuts[1:]):
        wild = ((1 << high) - (1 << low)) if max_bits % 2 else 0
        free = [1 << i for i in range(64) if not wild >> i & 1]
        flips = [sum(c) for n in range(max_bits // 2 + 1) for c in combinations(free, n)]
        out.append((wild, np.array(flips, dtype=np.uint64)))
    return out


def group_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all of ``members`` that chains of close fingerprints connect, one less than members at most."""
    left, found = members, []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            found += [(at, x) for x in left[near]]
            front += list(left[near])
            left = left[~near]
    return found


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links between distinct fingerprints at most ``max_bits`` apart that connect all such pairs."""
    masks = [(np.uint64(wild), flips) for wild, flips in variant_masks(max_bits)]

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column("fingerprint")).view(np.uint64)
            for at in range(0, len(values), 1 << 13):
                some = values[at:at + (1 << 13), None]
                for wild, flips in masks:
                    variants = ((some & ~wild) ^ flips).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(variants.view(np.int64)), pa.array(np.repeat(some[:, 0], len(flips)).view(np.int64))], ["variant", "fingerprint"])

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_key(batches, "variant", 1 << 18):
            keys, values = (np.asarray(table[c].combine_chunks()) for c in ("variant", "fingerprint"))
            values = values.view(np.uint64)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            direct = np.repeat(sizes <= DIRECT, sizes)
            found = []
            for step in range(1, DIRECT):
                near = (keys[step:] == keys[:-step]) & direct[step:]
                near[near] = np.bitwise_count(values[step:][near] ^ values[:-step][near]) <= max_bits
                found.append(np.stack([values[:-step][near], values[step:][near]], axis=1))
            for start, size in zip(starts[sizes > DIRECT], sizes[sizes > DIRECT]):
                links = group_links(np.unique(values[start:start + size]), max_bits)
                found.append(np.array(links, dtype=np.uint64).reshape(-1, 2))
            pairs = np.concatenate(found).view(np.int64)
            pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    variants = spread(prints.select("fingerprint")).mapInArrow(emit, "variant long, fingerprint long")
    return (variants.repartition("variant").sortWithinPartitions("variant")
            .mapInArrow(verify, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links reach. Texts that are null or hold no
    word have fingerprint 0. Repeated rows each get their row. A null doc_id is never the
    smallest; a group without any other has a null component_id. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(close_links(first, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(grouped.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_first(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Rows that repeat a kept doc_id go too. Rows without a doc_id stay, as nothing names them.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.where(F.col("doc_id").isNull()))


def to_hex(fingerprint: str) -> "F.Column":
    """The 16 lower-case hex digits of a fingerprint column."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
