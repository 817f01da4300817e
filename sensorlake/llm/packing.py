"""Packing tokenized documents into training sequences of bounded length.

Best fit in a tree: pieces are spread, so that every partition has long and short ones. Each
partition packs its own pieces, longest first, into the fullest sequence that still has room.
Sequences that come out nearly full are final. Underfull ones go on as items of their own to a
partition that gathers those of several others, where they are packed again, and so on until
one partition is left. Each partition sends on a few at most, so no task ever sees more than its
share.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import stored, texts, words_of

#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 600_000
#: A sequence with at most this share of its room unused is final.
SLACK = 0.005
#: Partitions of one round that meet in one partition of the next.
FAN_IN = 16

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: ASCII marks that a tokenizer keeps apart from letters before them.
ENDINGS = b".,!?;:*#$%&"


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit bytes; each is worked out when first asked for.

    Needs a tokenizer that ignores the case of ASCII letters, drops white space, never joins
    what stands on both sides of it and keeps ENDINGS apart from letters.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        stem = word.rstrip(ENDINGS)
        if stem.isalpha() and (stem != word or not stem.islower()):
            found = self[stem.lower()] + (self[word[len(stem):]] if stem != word else b"")
        else:
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One store of ids for all tasks of a worker."""
    return WordIds(tokenizer_file)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` tokens where longer."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = word_ids(tokenizer_file), struct.pack("<I", end_id)
        for batch in batches:
            doc_ids, rows = batch.column("doc_id").to_pylist(), []
            for i, text in texts(batch):
                data = b"".join(map(ids.__getitem__, words_of(text))) + end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at:at + 4 * capacity]
                    rows.append((doc_ids[i], piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and the fill of each bin; longest items first, each to the fullest bin with room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            at, room = len(filled), capacity
            filled.append(0)
        bins[i], offsets[i] = at, filled[at]
        filled[at] += need
        if room > need:
            with_room[room - need].append(at)
            rooms |= 1 << (room - need)
    return bins, offsets, np.array(filled, dtype=np.int64)


def pack_partitions(items: DataFrame, capacity: int, round_no: int) -> DataFrame:
    """Best fit within each partition of ``items``, whose ``length`` counts.

    Adds each item's bin and place there, how full the bin is, and whether the bin goes on to
    the next round. At most one bin is half empty or more: any two such bins would have been
    one. The next round thus brings FAN_IN such bins together, and the FAN_IN roomiest others
    of each partition offer them all the room they can use.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        bins, offsets, filled = best_fit(np.asarray(table["length"]), capacity)
        roomiest = np.argsort(filled, kind="stable")[:FAN_IN + 1]
        onward = np.zeros(len(filled), bool)
        onward[roomiest[filled[roomiest] < capacity * (1 - SLACK)]] = True
        first = (round_no << 56) + (TaskContext.get().partitionId() << 32)
        for name, values in (("bin", first + bins), ("offset", offsets), ("filled", filled[bins]), ("onward", onward[bins])):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches(1 << 16)

    schema = ", ".join(f"{name} {kind}" for name, kind in items.dtypes)
    return items.mapInArrow(run, f"{schema}, bin long, offset long, filled long, onward boolean")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): every token's place in a sequence.

    A document (doc_id, text) is its token ids and ``end_id``. Only documents longer than
    ``capacity`` are cut, into pieces of that length; the last piece may be shorter. ``start``
    counts the document's tokens before the piece, ``offset`` the sequence's. A null or empty
    text is ``end_id`` alone. Repeated rows are packed as often as they occur, null ids too. An
    empty table gives an empty result. Other columns are ignored.
    """
    items = stored(tokenized_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    # Tables are often sorted by source or length, and pieces of one length leave room that only others can fill.
    mixed = items.withColumn("row", F.monotonically_increasing_id()).repartition("row").drop("row")
    packed = places = stored(pack_partitions(mixed, capacity, 0), "packed")
    places = places.withColumnRenamed("bin", "sequence_id").drop("filled", "onward")
    partition = F.shiftright("bin", 32).bitwiseAND(0xFFFFFF)
    groups = (packed.agg(F.max(partition)).first()[0] or 0) + 1
    round_no = 0
    while groups > 1:
        groups, round_no = -(-groups // FAN_IN), round_no + 1
        items = (packed.where("onward").groupBy("bin").agg(F.first("filled").alias("length"))
                 .repartition(groups, partition % groups).withColumnRenamed("bin", "unit"))
        packed = stored(pack_partitions(items, capacity, round_no), "packed")
        moved = packed.select(F.col("unit").alias("sequence_id"), F.col("bin").alias("into"), F.col("offset").alias("after"))
        places = (places.join(moved, "sequence_id", "left")
                  .withColumn("sequence_id", F.coalesce("into", "sequence_id"))
                  .withColumn("offset", F.col("offset") + F.coalesce("after", F.lit(0))).drop("into", "after"))
    return places.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
