"""CSV sources of any size cut into pieces of whole records.

A piece has the encoding, delimiter and header of its source and some of its data records, so
pieces can be read apart from each other. Content at hand is cut in one go. Stored files are cut
into byte ranges that different tasks read. Whether a range starts inside a quoted field depends
on all before it. So each task first finds how its range ends in both cases, these small results
are put in a row, and then each task knows where its first record starts.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources.files import SAMPLE_BYTES, _decode, _is_blank, arrow_uri, profile_bytes, split_records

#: Bytes in a piece, and bytes read beyond a range at a time to finish its last record.
PIECE_BYTES, BEYOND = 64 * 2 ** 20, 2 ** 20

PIECES = "path string, member string, piece int, encoding string, sep string, columns array<string>, content binary"
_PIECES = pa.schema([("path", pa.string()), ("member", pa.string()), ("piece", pa.int32()), ("encoding", pa.string()),
                     ("sep", pa.string()), ("columns", pa.list_(pa.string())), ("content", pa.binary())])

# The rest of a quoted field after its first quote; doubled quotes belong to it.
_REST = re.compile(rb'(?:[^"]++|"")*+"')


def quoted_fields(data: bytes, start: int, sep: str, inside: bool = False):
    """(start, end) of the stretches of ``data`` within quotes. The end is None for a field that goes on after ``data``."""
    opening, at = re.compile(b"[\n" + re.escape(sep.encode()) + b']"'), start
    quote = start if inside or data[start:start + 1] == b'"' else None
    while True:
        if quote is None:
            found = opening.search(data, at)
            if not found:
                return
            quote = found.end() - 1
        closed = _REST.match(data, at if inside else quote + 1)
        yield quote, closed.end() if closed else None
        if not closed:
            return
        at, quote, inside = closed.end(), None, False


def record_start(data: bytes, start: int, least: int, sep: str, inside: bool = False) -> int | None:
    """The first place from ``least`` on where a record starts, read from ``start``; None if ``data`` holds none."""
    at = start
    for quote, end in quoted_fields(data, start, sep, inside):
        found = data.find(b"\n", max(at, least - 1), quote)
        if found >= 0:
            return found + 1
        if end is None:
            return None
        at = end
    found = data.find(b"\n", max(at, least - 1))
    return found + 1 if found >= 0 else None


def ends_inside(data: bytes, sep: str, inside: bool) -> bool:
    """Whether ``data``, which begins a line, ends within quotes."""
    return any(end is None for _, end in quoted_fields(data, 0, sep, inside)) if inside or b'"' in data else False


def read_header(data: bytes, encoding: str, sep: str) -> tuple[list[str] | None, int]:
    """The first record that isn't blank, and where the data after it starts."""
    start = 0
    while start < len(data):
        end = record_start(data, start, start + 1, sep) or len(data)
        record = next(split_records(_decode(data[start:end], encoding if not start else encoding.removesuffix("-sig")), sep), [])
        if not _is_blank(record):
            return record, end
        start = end
    return None, start


def plain_bytes(content: bytes, encoding: str) -> tuple[bytes, str]:
    """``content`` and its encoding, UTF-16 turned into UTF-8, as line breaks are found among single bytes."""
    return (_decode(content, encoding).encode("utf-8", "surrogatepass"), "utf-8") if encoding == "utf-16" else (content, encoding)


def cut_content(content: bytes, size: int):
    """(encoding, delimiter, header, records) for each piece of about ``size`` bytes; a source without data has an empty one."""
    encoding, sep = profile_bytes(content)
    data, encoding = plain_bytes(content, encoding)
    header, start = read_header(data, encoding, sep)
    encoding = encoding.removesuffix("-sig")
    if header is None or start >= len(data):
        yield encoding, sep, header, b""
    while header is not None and start < len(data):
        end = record_start(data, start, start + size, sep) or len(data)
        yield encoding, sep, header, data[start:end]
        start = end


def source_pieces(sources: DataFrame, size: int | None = None) -> DataFrame:
    """The pieces of CSV sources (path, member, content). ``columns`` is NULL for a source without a header."""
    size = size or PIECE_BYTES

    def run(batches):
        for batch in batches:
            for path, member, content in zip(batch.column("path"), batch.column("member"), batch.column("content")):
                for n, piece in enumerate(cut_content(content.as_py() or b"", size)):
                    yield pa.RecordBatch.from_pylist([dict(zip(_PIECES.names, (path.as_py(), member.as_py(), n, *piece)))], _PIECES)

    return sources.select("path", "member", "content").mapInArrow(run, PIECES)


class _Stored:
    """A stored file read by place."""

    def __init__(self, path: str, length: int):
        fs, name = pafs.FileSystem.from_uri(arrow_uri(path))
        self.file, self.length = fs.open_input_file(name), length
        self.encoding, self.sep = profile_bytes(self.read(0, min(length, SAMPLE_BYTES + 1)))

    def read(self, start: int, end: int) -> bytes:
        return self.file.read_at(end - start, start)

    def line_start(self, at: int) -> int:
        """The first place from ``at`` on that follows a line break, or the file's end."""
        at = max(0, at - 1) if at else 0
        while 0 < at < self.length:
            found = self.read(at, min(self.length, at + BEYOND)).find(b"\n")
            if found >= 0:
                return at + found + 1
            at += BEYOND
        return min(at, self.length)

    def records(self, start: int, end: int, inside: bool, after: int) -> bytes:
        """The records that start in this range, which begins a line, and not before ``after``, to the end of the last one."""
        data = self.read(start, end)
        first = record_start(data, 0, 0, self.sep, True) if inside else 0
        if first is None or max(first, after - start) >= len(data):
            return b""
        data = data[max(first, after - start):]
        if not ends_inside(data, self.sep, False):
            return data
        more, end_of_last = BEYOND, None
        while end_of_last is None and end < self.length:
            longer = min(self.length, end + more)
            rest = self.read(end, longer)
            # A quote at the very end of what was read may be half of a doubled one.
            end_of_last = record_start(rest, 0, 0, self.sep, True) if longer == self.length or not rest.endswith(b'"') else None
            more *= 2
            if end_of_last is None and longer == self.length:
                end_of_last = len(rest)
        return data + rest[:end_of_last] if end < self.length else data


def stored_pieces(spark: SparkSession, folder: str, size: int | None = None) -> DataFrame:
    """The pieces of the CSV files in ``folder``, each file of any size and read by many tasks.

    A UTF-16 file is read by one task. Spark passes over files of zero bytes.
    """
    size = size or PIECE_BYTES
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[cC][sS][vV]").option("recursiveFileLookup", "true").load(folder)
             .select("path", "length"))
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("length") / size) - 1).cast("int"))).alias("piece"))
    ranges = ranges.repartition("path", "piece")

    def borders(file: _Stored, piece: int) -> tuple[int, int]:
        if file.encoding == "utf-16":
            return (0, file.length) if not piece else (file.length, file.length)
        return file.line_start(piece * size), file.line_start((piece + 1) * size)

    def endings(frames):
        for frame in frames:
            rows = []
            for path, length, piece in frame.itertuples(index=False):
                file = _Stored(path, length)
                start, end = borders(file, piece)
                data = file.read(start, end) if file.encoding != "utf-16" else b""
                rows.append((path, length, piece, ends_inside(data, file.sep, False), ends_inside(data, file.sep, True) if data else True))
            yield type(frame)(rows, columns=["path", "length", "piece", "after_start", "after_inside"])

    def in_a_row(frame):
        frame, inside, found = frame.sort_values("piece"), False, []
        for after_start, after_inside in zip(frame["after_start"], frame["after_inside"]):
            found.append(inside)
            inside = bool(after_inside if inside else after_start)
        return frame[["path", "length", "piece"]].assign(inside=found)

    ended = ranges.mapInPandas(endings, "path string, length long, piece int, after_start boolean, after_inside boolean")
    placed = ended.groupBy("path").applyInPandas(in_a_row, "path string, length long, piece int, inside boolean").repartition("path", "piece")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                file = _Stored(row["path"], row["length"])
                head, encoding = plain_bytes(file.read(0, file.length if file.encoding == "utf-16" else min(file.length, max(size, SAMPLE_BYTES))), file.encoding)
                header, after = read_header(head, encoding, file.sep)
                start, end = borders(file, row["piece"])
                if file.encoding == "utf-16":
                    content = head[after:] if not row["piece"] else b""
                else:
                    content = file.records(start, end, row["inside"], after)
                yield pa.RecordBatch.from_pylist([dict(zip(_PIECES.names, (row["path"], "", row["piece"], encoding.removesuffix("-sig"), file.sep, header, content)))], _PIECES)

    return placed.mapInArrow(run, PIECES)


def piece_records(content: bytes, encoding: str, sep: str, width: int):
    """The data records of a piece: too long ones left out, short ones padded and empty fields NULL."""
    for record in split_records(_decode(content, encoding), sep):
        if not _is_blank(record) and len(record) <= width:
            yield [v if v != "" else None for v in record] + [None] * (width - len(record))
