"""Live XML snapshots of the traffic feed.

A snapshot is one ``<pms>`` document with one ``<pm>`` record per sensor, sometimes
nested inside ``<grupo>``. Landed snapshots arrive as a binary file listing
(``path, modificationTime, length, content``), either as a table or from
``spark.read.format("binaryFile")``.

Parsing happens once per document on the executors (``mapInArrow`` with the standard
library's expat-backed ElementTree, which also decides whether the document is
well-formed). The Python step only pulls the raw child texts out; trimming, number and
time typing run afterwards as Spark column expressions. Documents are independent, so
the parse is a narrow, shuffle-free stage that scales with the number of input splits.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.text import clean_text, decimal_comma, strip_ws, to_key, to_number
from sensorlake.functions.times import parse_history_time, to_utc_timestamp

# Children of <pm>, in the feed's order.
PM_FIELDS = (
    "fecha_hora", "idelem", "descripcion", "accesoAsociado", "intensidad", "ocupacion", "carga",
    "nivelServicio", "intensidadSat", "velocidad", "error", "subarea", "st_x", "st_y",
)
TEXT_FIELDS = ("descripcion", "accesoAsociado", "error", "subarea")
NUMBER_FIELDS = ("intensidad", "ocupacion", "carga", "nivelServicio", "intensidadSat", "velocidad")
COORD_FIELDS = ("st_x", "st_y")

FILE_LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# One row per <pm>, plus one row with NULL pm_pos for a document that has no <pm> or is
# not well-formed, so per-document reports see every file from the same parse.
RAW_SCHEMA = T.StructType(
    [T.StructField("snapshot_path", T.StringType()),
     T.StructField("modificationTime", T.TimestampType()),
     T.StructField("parsed", T.BooleanType()),
     T.StructField("n_pm", T.IntegerType()),
     T.StructField("document_time", T.StringType()),
     T.StructField("pm_pos", T.IntegerType())]
    + [T.StructField(f"raw_{name}", T.StringType()) for name in PM_FIELDS]
)

READING_COLUMNS = (
    "snapshot_path", "pm_pos", "fecha_hora", "idelem", "descripcion", "accesoAsociado", "intensidad",
    "ocupacion", "carga", "nivelServicio", "intensidadSat", "velocidad", "error", "subarea", "st_x", "st_y",
)


# The encoding that a document declares for itself.
_DECLARED = re.compile(rb"""\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._:-]+)["']""")
#: Records packed and handed on at a time, and bytes of a document parsed at a time.
OUTPUT_ROWS, PARSED_BYTES = 2_000, 2 ** 16
_FIELDS = frozenset(PM_FIELDS)


class _PmReader:
    """Takes the raw child texts of every <pm> from an XML parser as it goes, and appends them to ``records`` in document order.

    Nothing else of the document is kept but the texts of its root's own children.
    """

    def __init__(self, records):
        self.records, self.root, self.opened, self.waiting, self.depth, self.text = records, None, [], [], 0, None

    def start(self, tag, attributes):
        parent = self.opened[-1] if self.opened else None
        self.text = None
        if parent is not None and tag in _FIELDS and tag not in parent:  # the first of equal ones stays
            self.text = parent[tag] = []
        element = {} if tag == "pm" or self.root is None else None
        self.root = element if self.root is None else self.root
        self.opened.append(element)
        if tag == "pm":
            self.depth += 1
            self.waiting.append(element)

    def data(self, text):
        if self.text is not None:
            self.text.append(text)

    def end(self, tag):
        self.text = None  # what follows a child isn't its parent's text
        self.opened.pop()
        if tag == "pm":
            self.depth -= 1
            if not self.depth:
                for pm in self.waiting:
                    self.records.append(tuple(["".join(pm[name]) if name in pm else None for name in PM_FIELDS]))
                self.waiting.clear()


class _PackedRecords:
    """Records kept as Arrow columns, which take about as much memory as their texts."""

    schema = pa.schema([(f"raw_{name}", pa.string()) for name in PM_FIELDS])

    def __init__(self):
        self.packed, self.rows = [], []

    def append(self, row: tuple) -> None:
        self.rows.append(row)
        if len(self.rows) == OUTPUT_ROWS:
            self.pack()

    def pack(self) -> list[pa.RecordBatch]:
        """All records so far."""
        if self.rows:
            self.packed.append(pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*self.rows)], schema=self.schema))
            self.rows.clear()
        return self.packed


def _read_document(content, records) -> tuple:
    reader = _PmReader(records)
    parser = ET.XMLParser(target=reader)
    for at in range(0, len(content), PARSED_BYTES):
        parser.feed(content[at:at + PARSED_BYTES])
    parser.close()
    time = reader.root.get("fecha_hora")
    return None if time is None else "".join(time), records


def parse_document(content: bytes | memoryview | None, collection: type = list) -> tuple | None:
    """The document's own time and a ``collection`` of the raw child texts of every <pm> in document order.

    None if it isn't well-formed or nothing here can read its encoding.
    """
    content = b"" if content is None else content
    try:
        return _read_document(content, collection())
    except (ET.ParseError, ValueError, LookupError):
        # The XML parser knows few encodings of several bytes a character; Python may know this one.
        declared = _DECLARED.match(content)
    try:
        return _read_document(str(content, declared[1].decode("ascii")), collection()) if declared else None
    except (ET.ParseError, ValueError, LookupError):
        return None


def _extract_batches(batches):
    """Per document: parse it, emit the raw child texts of every <pm> in document order."""
    heads = pa.schema([
        ("snapshot_path", pa.string()), ("modificationTime", pa.timestamp("us", tz="UTC")),
        ("parsed", pa.bool_()), ("n_pm", pa.int32()), ("document_time", pa.string()), ("pm_pos", pa.int32())])
    schema = pa.schema([*heads, *_PackedRecords.schema])
    waiting, n_waiting = [], 0

    def rows_of(path, mtime, content):
        document_time, records = parse_document(content, _PackedRecords) or (None, None)
        parts = records.pack() if records else []
        n_pm = sum(map(len, parts))
        if not n_pm:
            empty = (path, mtime, records is not None, 0, *[None] * (len(schema) - 4))
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(empty, schema)], schema=schema)
        pos = 1
        while parts:
            part = parts.pop(0)
            same = [pa.repeat(pa.scalar(v, f.type), len(part)) for v, f in zip((path, mtime, True, n_pm, document_time), heads)]
            yield pa.RecordBatch.from_arrays([*same, pa.array(range(pos, pos + len(part)), pa.int32()), *part.columns], schema=schema)
            pos += len(part)

    for batch in batches:
        for path, mtime, content in zip(batch.column("path"), batch.column("modificationTime"), batch.column("content")):
            content = memoryview(content.as_buffer()) if content.is_valid else None
            for rows in rows_of(path.as_py(), mtime.as_py(), content):
                waiting.append(rows)
                n_waiting += len(rows)
                if n_waiting >= OUTPUT_ROWS:
                    yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                    waiting, n_waiting = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def parse_snapshot_files(files: DataFrame) -> DataFrame:
    """Raw parse of a binary file listing: see ``RAW_SCHEMA``."""
    listing = files.select("path", F.col("modificationTime").cast("timestamp").alias("modificationTime"), "content")
    return listing.mapInArrow(_extract_batches, RAW_SCHEMA)


def type_readings(raw: DataFrame, keep: tuple[str, ...] = ("modificationTime",),
                  placeholders: bool = False) -> DataFrame:
    """Typed readings from the raw parse: one row per <pm>, cleaned by the feed's rules.

    With ``placeholders`` the one-per-file rows of malformed or empty snapshots are kept too
    (NULL ``pm_pos``), along with the file's ``parsed`` flag and record count ``n_pm``.
    """
    cols = [F.col("snapshot_path"), F.col("pm_pos"),
            to_utc_timestamp("raw_fecha_hora").alias("fecha_hora"),
            to_key("raw_idelem").alias("idelem")]
    for name in PM_FIELDS[2:]:
        raw_col = F.col(f"raw_{name}")
        if name in TEXT_FIELDS:
            cols.append(clean_text(raw_col).alias(name))
        elif name in COORD_FIELDS:
            cols.append(decimal_comma(raw_col).alias(name))
        else:
            cols.append(to_number(raw_col).alias(name))
    extra = [F.col(k) for k in keep]
    if placeholders:
        return raw.select(*cols, *extra, "parsed", "n_pm")
    return raw.where(F.col("pm_pos").isNotNull()).select(*cols, *extra)


def readings_with_document_time(files: DataFrame, utc_offset: int = 2) -> DataFrame:
    """Readings whose missing or unreadable time is that at the head of their document.

    A document time written ``d/m/Y H:M:S`` is local, ``utc_offset`` hours ahead of UTC.
    ``time_source`` tells where a reading's time comes from: ``reading``, ``document`` or NULL for none.
    """
    local = parse_history_time(strip_ws("document_time"), ("d/M/yyyy H:m:s",)).cast("timestamp")
    head = F.coalesce(to_utc_timestamp("document_time"), local - F.make_dt_interval(hours=F.lit(utc_offset)))
    source = F.when(F.col("fecha_hora").isNotNull(), "reading").when(head.isNotNull(), "document")
    readings = type_readings(parse_snapshot_files(files), keep=("document_time",))
    return (readings.withColumn("time_source", source).withColumn("fecha_hora", F.coalesce("fecha_hora", head))
            .select(*READING_COLUMNS, "time_source"))


def snapshot_readings(files: DataFrame, with_landing_time: bool = False) -> DataFrame:
    """Every landed snapshot parsed into one typed row per sensor record.

    Malformed files give no rows. With ``with_landing_time`` the file's
    ``modificationTime`` is kept, for the jobs that order snapshots by landing.
    """
    readings = type_readings(parse_snapshot_files(files))
    if not with_landing_time:
        readings = readings.drop("modificationTime")
    return readings


def snapshot_facts(files: DataFrame) -> DataFrame:
    """Per file of the listing: its number of records, NULL if it can't be read, and its first and last reading time."""
    time = to_utc_timestamp("raw_fecha_hora")
    facts = parse_snapshot_files(files).groupBy(F.col("snapshot_path").alias("path")).agg(
        F.max(F.when(F.col("parsed"), F.col("n_pm"))).alias("records"), F.min(time).alias("first_time"), F.max(time).alias("last_time"))
    return files.select("path", F.col("modificationTime").cast("timestamp"), "length").join(facts, "path")


def read_snapshot_docs(spark: SparkSession, path: str) -> DataFrame:
    """Landed snapshots stored as a table in the binary-file-listing shape."""
    return spark.read.parquet(path)


def read_landed_xml(spark: SparkSession, folder: str, glob: str = "*.xml") -> DataFrame:
    """Landed snapshot files read straight from a folder."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder))
