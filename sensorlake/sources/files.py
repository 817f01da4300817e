"""Landed resource files: ZIP members and CSV text of unknown encoding and dialect.

Landed files arrive as a binary file listing (``path, modificationTime, length, content``).
Every step here is one pass per file on the executors (``mapInArrow``): the standard
library's ``zipfile`` opens archives, a 512,000-byte sample decides encoding and delimiter,
and ``csv`` splits the decoded text. The output is row-shaped (one row per CSV line, its
cells as an array) so that typing, counting and writing stay in Spark.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import sys
import zipfile
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_BYTES = 512_000
# Delimiter candidates in preference order, and the fallback when none qualifies.
DELIMITERS = (",", ";", "\t", "|")
DEFAULT_DELIMITER = ";"
QUOTE = '"'
# Encodings and separators tried, in order, when a source's first read fails.
FALLBACK_ENCODINGS = ("latin-1", "utf-8", "utf-16")
FALLBACK_SEPARATORS = (";", ",", "\t", "|")

ZIP_MEMBER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("sep", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
])

ROWS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def arrow_uri(path: str) -> str:
    """A Hadoop path as Arrow expects it: with a scheme, percent-encoded, ``s3a`` as ``s3``."""
    uri = path if "://" in path else "file://" + path.removeprefix("file:")
    return quote(re.sub("^s3a://", "s3://", uri), safe=":/")


# --- ZIP archives ------------------------------------------------------------------------

def zip_members(content: bytes, first_only: bool = False):
    """(member, pos, bytes, error) of each of an archive's CSV members, or one error without a member."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        infos = archive.infolist()
    except Exception:
        yield None, None, None, "unreadable"
        return
    found = False
    for pos, info in enumerate(infos, 1):
        if info.is_dir() or not info.filename.lower().endswith(".csv"):
            continue
        found = True
        try:
            data, error = archive.read(info), None
        except Exception:
            data, error = None, "unreadable"
        yield info.filename, pos, data, error
        if first_only:
            break
    if not found:
        yield None, None, None, "no_csv"


def first_csv(archive) -> tuple:
    """(name, stream, error) of an archive file's first CSV member, which is read through once, as a damaged one gives no rows."""
    try:
        opened = zipfile.ZipFile(archive)
        info = next((i for i in opened.infolist() if not i.is_dir() and i.filename.lower().endswith(".csv")), None)
        if info is None:
            return None, None, "no_csv"
        with opened.open(info) as stream:
            while stream.read(2 ** 20):
                pass
        return info.filename, opened.open(info), None
    except Exception:
        return None, None, "unreadable"


def first_csv_errors(zips: DataFrame) -> DataFrame:
    """``path`` and ``error`` of the ZIPs whose first CSV member can't be read or is missing."""
    schema = pa.schema([("path", pa.string()), ("error", pa.string())])

    def run(batches):
        for batch in batches:
            found = [(path.as_py(), first_csv(pa.BufferReader(content.as_buffer()))[2]) for path, content in zip(batch.column("path"), batch.column("content"))]
            yield pa.RecordBatch.from_pylist([{"path": path, "error": error} for path, error in found if error], schema)

    return zips.select("path", "content").mapInArrow(run, "path string, error string")


def explode_zips(files: DataFrame, first_only: bool = False) -> DataFrame:
    """One row per CSV member of every landed ZIP, or one error row per bad archive."""
    zips = files.where(F.lower("path").endswith(".zip")).select("path", "content")

    def run(batches):
        schema = pa.schema([("path", pa.string()), ("member", pa.string()), ("pos", pa.int32()),
                            ("content", pa.binary()), ("error", pa.string())])
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                # One member at a time, as an archive may hold far more than its own size.
                for member, pos, data, error in zip_members(content.as_py(), first_only):
                    row = (path.as_py(), member, pos, data, error)
                    yield pa.RecordBatch.from_pydict({k: [v] for k, v in zip(schema.names, row)}, schema=schema)

    return zips.mapInArrow(run, ZIP_MEMBER_SCHEMA)


def csv_sources(files: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Plain CSV files (member '') and readable CSV members of ZIPs: ``path, member, content``."""
    plain = files.where(F.lower("path").endswith(".csv")).select("path", F.lit("").alias("member"), "content")
    members = members if members is not None else explode_zips(files)
    good = members.where(F.col("error").isNull()).select("path", "member", "content")
    return plain.unionByName(good)


# --- encoding and dialect ----------------------------------------------------------------

def _valid_utf8(sample: bytes, was_cut: bool) -> bool:
    try:
        sample.decode("utf-8")
        return True
    except UnicodeDecodeError as exc:
        # One incomplete character at the very end (the sample may cut it) is tolerated.
        return was_cut and exc.reason == "unexpected end of data" and exc.end == len(sample)


def detect_encoding(sample: bytes, was_cut: bool = True) -> str:
    """Encoding of a CSV from its first bytes; ``was_cut`` says that more follow, which may complete a last character."""
    if sample.startswith(b"\xef\xbb\xbf"):
        return "utf-8-sig"
    if sample.startswith(b"\xff\xfe") or sample.startswith(b"\xfe\xff"):
        return "utf-16"
    if _valid_utf8(sample, was_cut):
        return "utf-8"
    return "latin-1"


# Bytes that don't fit a file's encoding are read as Latin-1, so none is lost. This also reads a
# Latin-1 file right whose first letter with an accent comes after the sample.
codecs.register_error("as-latin-1", lambda error: (error.object[error.start:error.end].decode("latin-1"), error.end))


def _decode(data: bytes, encoding: str, strict: bool = False) -> str:
    return data.decode(encoding, errors="strict" if strict else "as-latin-1")


_LONE_RETURN = re.compile(r"\r(?!\n)")
# A quoted field: quotes at its start, after a line break or a possible delimiter; quotes inside are doubled.
_QUOTED_FIELD = re.compile(r'(?:^|(?<=[,;\t|\n]))"(?:[^"]|"")*"')


def detect_delimiter(sample_text: str, was_cut: bool) -> str:
    """The candidate whose count outside quoted fields most often equals the header's, line by line."""
    lines = _QUOTED_FIELD.sub("", sample_text).split("\n")
    if was_cut:
        lines = lines[:-1]
    lines = [ln for ln in lines if ln.strip()]
    if not lines:
        return DEFAULT_DELIMITER
    header, rest = lines[0], lines[1:]
    best, best_score = None, -1.0
    for cand in DELIMITERS:
        h = header.count(cand)
        if h < 1:
            continue
        score = (sum(1 for ln in rest if ln.count(cand) == h) / len(rest)) if rest else 0.0
        if score > best_score:
            best, best_score = cand, score
    return best or DEFAULT_DELIMITER


def profile_bytes(content: bytes) -> tuple[str, str]:
    """(encoding, delimiter) of a CSV from its first 512,000 bytes."""
    content = content or b""
    sample = content[:SAMPLE_BYTES]
    encoding = detect_encoding(sample, len(content) > SAMPLE_BYTES)
    text = sample.decode(encoding, errors="ignore")
    return encoding, detect_delimiter(text, len(content) > SAMPLE_BYTES)


def _is_blank(record: list[str]) -> bool:
    """True for a line without characters or of white space alone; a line of two quotes holds an empty field."""
    return not record or (len(record) == 1 and record[0].isspace())


def split_records(text: str, sep: str):
    """CSV records of decoded text: CRLF or LF line ends, quoted fields may span lines, other carriage returns are text."""
    csv.field_size_limit(sys.maxsize)
    mark = None
    if _LONE_RETURN.search(text):
        # The csv module would end the line there, so a character that the text lacks stands in for it.
        mark = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
        text = _LONE_RETURN.sub(mark, text)
    records = csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar=QUOTE, doublequote=True, strict=False)
    return records if mark is None else ([v.replace(mark, "\r") for v in record] for record in records)


def iter_table_text(content: bytes, encoding: str, sep: str, strict: bool = False):
    """(header, iterator of data records) of a CSV: blank lines skipped, first non-blank line is
    the header. Records are produced one at a time, so a large file is never held as rows."""
    records = (r for r in split_records(_decode(content or b"", encoding, strict), sep) if not _is_blank(r))
    header = next(records, None)
    return header, records


def iter_table_stream(stream, encoding: str, sep: str):
    """What :func:`iter_table_text` gives, from a stream of bytes that is never held whole."""
    csv.field_size_limit(sys.maxsize)
    mark = "\udc0d"  # stands in for lone carriage returns; decoded text holds no half of a pair
    lines = io.TextIOWrapper(stream, encoding, errors="as-latin-1", newline="\n")
    reader = csv.reader((_LONE_RETURN.sub(mark, line) if "\r" in line else line for line in lines), delimiter=sep, quotechar=QUOTE, doublequote=True, strict=False)
    records = (r for r in ([v.replace(mark, "\r") for v in record] for record in reader) if not _is_blank(r))
    return next(records, None), records


def read_table_text(content: bytes, encoding: str, sep: str, strict: bool = False):
    """(header, list of data records) of a CSV; see :func:`iter_table_text`."""
    header, records = iter_table_text(content, encoding, sep, strict)
    return header, list(records)


def first_record(content: bytes, encoding: str, sep: str) -> list[str] | None:
    """The first non-blank record, read from the sample when it holds a whole line."""
    content = content or b""
    sample = content[:SAMPLE_BYTES]
    text = sample.decode(encoding, errors="ignore")
    if len(content) > SAMPLE_BYTES and "\n" not in text:
        text = _decode(content, encoding)
    return next((r for r in split_records(text, sep) if not _is_blank(r)), None)


def _arrow(schema_pairs):
    return pa.schema(schema_pairs)


OUTPUT_BATCH_ROWS = 10_000


class _Batches:
    """Collects output rows and hands them out as Arrow batches of bounded size."""

    def __init__(self, schema: pa.Schema):
        self.schema = schema
        self.cols = {n: [] for n in schema.names}
        self.n = 0

    def add(self, *values) -> pa.RecordBatch | None:
        for k, v in zip(self.schema.names, values):
            self.cols[k].append(v)
        self.n += 1
        return self.flush() if self.n >= OUTPUT_BATCH_ROWS else None

    def flush(self) -> pa.RecordBatch | None:
        if not self.n:
            return None
        batch = pa.RecordBatch.from_pydict(self.cols, schema=self.schema)
        self.cols = {n: [] for n in self.schema.names}
        self.n = 0
        return batch


def profile_sources(sources: DataFrame) -> DataFrame:
    """Encoding, delimiter, quote and header columns of every CSV source."""
    schema = _arrow([("path", pa.string()), ("member", pa.string()), ("bytes", pa.int64()),
                     ("encoding", pa.string()), ("sep", pa.string()), ("quote", pa.string()),
                     ("columns", pa.list_(pa.string()))])

    def run(batches):
        for batch in batches:
            out = {n: [] for n in schema.names}
            for path, member, content in zip(batch.column("path").to_pylist(), batch.column("member").to_pylist(),
                                             batch.column("content").to_pylist()):
                content = content or b""
                encoding, sep = profile_bytes(content)
                header = first_record(content, encoding, sep)
                for k, v in zip(schema.names, (path, member, len(content), encoding, sep, QUOTE, header)):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return sources.select("path", "member", "content").mapInArrow(run, PROFILE_SCHEMA)


def scan_sources(sources: DataFrame, with_header: bool = False) -> DataFrame:
    """Data records of every CSV source: too-long rows dropped, short rows padded with NULL.

    ``with_header`` adds the header as row 0.
    """
    schema = _arrow([("path", pa.string()), ("member", pa.string()), ("row_no", pa.int64()),
                     ("cells", pa.list_(pa.string()))])

    def run(batches):
        out = _Batches(schema)
        for batch in batches:
            for path, member, content in zip(*(batch.column(n) for n in ("path", "member", "content"))):
                path, member, content = path.as_py(), member.as_py(), content.as_py() or b""
                encoding, sep = profile_bytes(content)
                header, records = iter_table_stream(io.BytesIO(content), encoding, sep)
                if not header:
                    continue
                width, row_no = len(header), 0
                full = out.add(path, member, 0, header) if with_header else None
                if full is not None:
                    yield full
                for record in records:
                    if len(record) > width:
                        continue
                    row_no += 1
                    cells = [v if v != "" else None for v in record] + [None] * (width - len(record))
                    full = out.add(path, member, row_no, cells)
                    if full is not None:
                        yield full
        last = out.flush()
        if last is not None:
            yield last

    return sources.select("path", "member", "content").mapInArrow(run, ROWS_SCHEMA)


def scan_columns(sources: DataFrame, names: tuple[str, ...], encoding: str | None = None, sep: str | None = None,
                 zipped: bool = False) -> DataFrame:
    """``path``, ``member``, ``row_no`` and the text of the columns called ``names``, in any order in the file, of every data record.

    Missing columns and empty fields are NULL; rows are kept and padded as :func:`scan_sources`
    does. Encoding and delimiter are detected unless given. With ``zipped``, which needs both, each
    source is a ZIP whose first CSV member is read as a stream.
    """
    schema = _arrow([("path", pa.string()), ("member", pa.string()), ("row_no", pa.int64()), *((n, pa.string()) for n in names)])

    def run(batches):
        out = _Batches(schema)
        for batch in batches:
            for path, member, content in zip(*(batch.column(n) for n in ("path", "member", "content"))):
                path, member = path.as_py(), member.as_py()
                if zipped:
                    member, stream, error = first_csv(pa.BufferReader(content.as_buffer()))
                    if error:
                        continue
                    header, records = iter_table_stream(stream, encoding, sep)
                else:
                    content = content.as_py() or b""
                    found = profile_bytes(content)
                    header, records = iter_table_text(content, encoding or found[0], sep or found[1])
                places = [header.index(n) if n in header else None for n in names] if header else []
                row_no = 0
                for record in records:
                    if len(record) > len(header):
                        continue
                    row_no += 1
                    cells = [record[i] or None if i is not None and i < len(record) else None for i in places]
                    full = out.add(path, member, row_no, *cells)
                    if full is not None:
                        yield full
        last = out.flush()
        if last is not None:
            yield last

    return sources.select("path", "member", "content").mapInArrow(
        run, "path string, member string, row_no bigint, " + ", ".join(f"{n} string" for n in names))


def fallback_attempts(detected_encoding: str, detected_sep: str):
    """Up to 20 (encoding, separator) pairs in trial order, detected values first."""
    encodings = [detected_encoding] + list(FALLBACK_ENCODINGS)
    seps = [detected_sep] + list(FALLBACK_SEPARATORS)
    return [(e, s) for e in encodings for s in seps]


def _reads(content: bytes, encoding: str, sep: str) -> bool:
    try:
        header, _ = read_table_text(content, encoding, sep, strict=True)
    except (UnicodeDecodeError, UnicodeError, csv.Error, LookupError):
        return False
    return bool(header) and any(h.strip() for h in header)


FALLBACK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("member", T.StringType()),
    T.StructField("detected_encoding", T.StringType()), T.StructField("detected_sep", T.StringType()),
    T.StructField("encoding", T.StringType()), T.StructField("sep", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
])


def choose_read_options(sources: DataFrame) -> DataFrame:
    """For sources whose detected options do not read, the first of 20 attempts that does."""
    schema = _arrow([(f.name, pa.string() if f.name != "attempt" else pa.int32()) for f in FALLBACK_SCHEMA.fields])

    def run(batches):
        for batch in batches:
            out = {n: [] for n in schema.names}
            for path, member, content in zip(batch.column("path").to_pylist(), batch.column("member").to_pylist(),
                                             batch.column("content").to_pylist()):
                content = content or b""
                enc, sep = profile_bytes(content)
                if _reads(content, enc, sep):
                    continue
                chosen = (None, None, None)
                for i, (e, s) in enumerate(fallback_attempts(enc, sep), 1):
                    if i > 1 and _reads(content, e, s):
                        chosen = (e, s, i)
                        break
                for k, v in zip(schema.names, (path, member, enc, sep) + chosen):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return sources.select("path", "member", "content").mapInArrow(run, FALLBACK_SCHEMA)


def read_csv_inferred(spark, path: str, sep: str | None = None, null_value: str = "NA"):
    """A headed CSV read with types inferred from all rows; the delimiter is detected when not given.

    Detection looks at the file's first 512,000 bytes only. Empty fields and ``null_value``
    read as NULL.
    """
    encoding = "utf-8"
    if sep is None:
        sample = (spark.read.format("binaryFile").load(path)
                  .select(F.substring("content", 1, SAMPLE_BYTES).alias("s"), "length").first())
        if sample is None:
            raise ValueError(f"{path}: no such file")
        head = bytes(sample["s"])
        encoding = detect_encoding(head, sample["length"] > SAMPLE_BYTES)
        sep = detect_delimiter(head.decode(encoding, errors="ignore"), sample["length"] > SAMPLE_BYTES)
    charset = {"utf-8-sig": "UTF-8", "utf-16": "UTF-16", "latin-1": "ISO-8859-1"}.get(encoding, "UTF-8")
    return (spark.read.option("header", True).option("inferSchema", True).option("samplingRatio", 1.0)
            .option("sep", sep).option("quote", QUOTE).option("escape", QUOTE).option("encoding", charset)
            .option("nullValue", null_value)
            .option("multiLine", charset == "UTF-16").csv(path))
