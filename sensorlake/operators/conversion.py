"""CSV sources to typed Parquet datasets, and the per-source outcome table.

Sources are cut into pieces of whole records, so a large one is worked on in many steps or tasks:

1. Each piece counts, column by column, the values that fit each type. The sums give the column
   types, which go into a small stored plan with the dataset's folder.
2. Each piece is read again, typed and written as a file of the source's own Snappy Parquet
   dataset. A source with a failing piece becomes an ``error`` row and never stops the others. A
   retried task rewrites the same file, so retries are safe.
"""

from __future__ import annotations

import json
import logging
import math
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.text import NUMBER_PATTERN
from sensorlake.functions.urls import base_name_to_file_name, parquet_name_for
from sensorlake.session import checkpoint_root
from sensorlake.sources.files import arrow_uri, scan_sources
from sensorlake.sources.pieces import piece_records, source_pieces

log = logging.getLogger(__name__)

# Cell values read as missing.
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN")
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

OUTCOME_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("member", T.StringType()),
    T.StructField("parquet_name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_columns", T.IntegerType()),
    T.StructField("error", T.StringType()),
])
WRITE_SCHEMA = T.StructType(OUTCOME_SCHEMA.fields + [T.StructField("dataset_path", T.StringType())])
COUNTS = ("n_rows", "n_values", "n_int", "n_num", "n_bool")
#: Rows that are typed and written at a time.
ROW_GROUP_ROWS = 200_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that it is worked out once and its size is known."""
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tolerant_cells(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Long form of the scanned rows: one row per kept data line and header column."""
    headers = profiles.where(F.col("columns").isNotNull()).select(
        F.col("path").alias("__p"), F.col("member").alias("__m"), "columns")
    joined = rows.join(headers, (F.col("path") == F.col("__p")) & (F.col("member") == F.col("__m")))
    return joined.select("path", "member", "row_no",
                         F.inline(F.arrays_zip(F.sequence(F.lit(1), F.size("columns")).alias("column_no"),
                                               F.col("columns").alias("column_name"),
                                               F.col("cells").alias("value"))))


def source_cells(sources: DataFrame) -> DataFrame:
    """Every cell of every source by position, the header's names in row 0."""
    return scan_sources(sources, with_header=True).select(
        "path", "member", "row_no", F.posexplode("cells").alias("column_no", "value")).withColumn(
        "column_no", F.col("column_no") + 1)


def header_name():
    """Aggregate: the column's name in the header."""
    return F.max(F.when(F.col("row_no") == 0, F.col("value"))).alias("column_name")


def row_groups(piece: dict, rows: int):
    """The piece's data records, as columns of at most ``rows`` values."""
    width, held = len(piece["columns"]), []
    for record in piece_records(piece["content"], piece["encoding"], piece["sep"], width):
        held.append(record)
        if len(held) == rows:
            yield list(zip(*held))
            held = []
    if held:
        yield list(zip(*held))


def _fitting(values: tuple) -> list[int]:
    """How many of a column's cells there are, hold a value, and fit an integer, a number and a truth value."""
    cells = pa.array(values, pa.string())
    cells = cells.filter(pc.invert(pc.is_in(cells, pa.array([None, *NULL_TOKENS], pa.string()))))
    whole = cells.filter(pc.match_substring_regex(cells, INTEGER_PATTERN))
    long = whole.filter(pc.greater(pc.binary_length(whole), 18)).to_pylist()
    too_long = sum(not -2 ** 63 <= int(v) < 2 ** 63 for v in long)
    return [len(values), len(cells), len(whole) - too_long, pc.sum(pc.match_substring_regex(cells, NUMBER_PATTERN)).as_py() or 0,
            pc.sum(pc.is_in(pc.utf8_lower(cells), pa.array(["true", "false"]))).as_py() or 0]


def piece_counts(pieces: DataFrame) -> DataFrame:
    """Per piece and header column: its rows, its values and those that fit each type."""
    names = ["path", "member", "piece", "column_no", "column_name", *COUNTS]
    schema = pa.schema([(n, pa.string() if n in ("path", "member", "column_name") else pa.int32() if n in ("piece", "column_no") else pa.int64()) for n in names])

    def run(batches):
        for batch in batches:
            for piece in batch.to_pylist():
                if not piece["columns"]:
                    continue
                sums = [[0] * len(COUNTS) for _ in piece["columns"]]
                for columns in row_groups(piece, ROW_GROUP_ROWS):
                    sums = [[a + b for a, b in zip(total, _fitting(values))] for total, values in zip(sums, columns)]
                rows = [(piece["path"], piece["member"], piece["piece"], i, name, *total) for i, (name, total) in enumerate(zip(piece["columns"], sums), 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return pieces.mapInArrow(run, "path string, member string, piece int, column_no int, column_name string, " + ", ".join(f"{n} long" for n in COUNTS))


def column_counts(counts: DataFrame) -> DataFrame:
    """Counts of pieces added up per source and column."""
    return counts.groupBy("path", "member", "column_no").agg(F.max("column_name").alias("column_name"), *[F.sum(c).alias(c) for c in COUNTS])


def fitting_type():
    """The type that all counted values of a column fit: bigint, double, boolean or string, which also stands for none."""
    n = F.col("n_values")
    return (F.when(n == 0, "string").when(F.col("n_int") == n, "bigint").when(F.col("n_num") == n, "double")
            .when(F.col("n_bool") == n, "boolean").otherwise("string"))


def column_types(sources: DataFrame) -> DataFrame:
    """Type of each source column from all its cells."""
    return column_counts(piece_counts(source_pieces(sources))).select("path", "member", "column_no", "column_name", fitting_type().alias("type"),
                                         (F.col("n_rows") - F.col("n_values")).alias("n_null"))


def source_parquet_name(path_col: str = "path", member_col: str = "member"):
    """Parquet name from the member's base name, or the file's name for a plain CSV."""
    name = F.when(F.col(member_col) == "", F.col(path_col)).otherwise(F.col(member_col))
    base = F.regexp_extract(name, r"([^/]*)$", 1)
    return parquet_name_for(base_name_to_file_name(base, F.lit("CSV")))


def unique_names(names: list[str]) -> list[str]:
    """Header names made usable as Parquet columns: empty ones numbered, repeats suffixed."""
    used: set[str] = set()
    out = []
    for i, name in enumerate(names, 1):
        base = name = name if name.strip() else f"col_{i}"
        n = 1
        while name.lower() in used:
            n += 1
            name = f"{base}_{n}"
        used.add(name.lower())
        out.append(name)
    return out


def typed_array(values: list, kind: str) -> pa.Array:
    """Arrow column of one CSV column's cells, typed as inferred; missing tokens are NULL."""
    cells = [None if v is None or v in NULL_TOKENS else v for v in values]
    if kind == "bigint":
        return pa.array([None if v is None else int(v) for v in cells], pa.int64())
    if kind == "double":
        return pa.array([None if v is None else float(v) for v in cells], pa.float64())
    if kind == "boolean":
        return pa.array([None if v is None else v.lower() == "true" for v in cells], pa.bool_())
    return pa.array(cells, pa.string())


def write_piece(piece: dict) -> tuple[int, int]:
    """Write the piece as its own file of the dataset in folder ``target``; (rows, columns).

    Columns are typed by ``kinds``. With ``with_origin`` the source's path and member come first.
    """
    header = piece["columns"]
    if not header:
        raise ValueError("no header columns")
    kinds = list(piece["kinds"] or []) or ["string"] * len(header)
    origin = {"path": piece["path"], "member": piece["member"]} if piece["with_origin"] else {}
    schema = pa.schema([(n, typed_array([], k).type) for n, k in zip(unique_names([*origin, *header]), ["string"] * len(origin) + kinds)])
    fs, base = pafs.FileSystem.from_uri(arrow_uri(piece["target"]))
    fs.create_dir(base, recursive=True)
    path, n_rows = f"{base}/{piece['file']}", 0
    with pq.ParquetWriter(path, schema, filesystem=fs, compression="snappy") as writer:
        for columns in row_groups(piece, ROW_GROUP_ROWS):
            n = len(columns[0])
            arrays = [pa.array([value] * n, pa.string()) for value in origin.values()]
            writer.write_table(pa.Table.from_arrays(arrays + [typed_array(list(c), k) for c, k in zip(columns, kinds)], schema=schema))
            n_rows += n
    info = fs.get_file_info(path)
    if info.type != pafs.FileType.File or not info.size:
        raise RuntimeError("written output is missing or empty")
    return n_rows, len(header)


def write_pieces(pieces: DataFrame) -> DataFrame:
    """Write every piece (with kinds, target, file and with_origin); one outcome row per source, saved so that this happens once."""
    names = ["path", "member", "n_rows", "n_columns", "error", "dataset_path"]
    schema = pa.schema([(n, pa.int64() if n == "n_rows" else pa.int32() if n == "n_columns" else pa.string()) for n in names])

    def run(batches):
        for batch in batches:
            for piece in batch.to_pylist():
                try:
                    found = (*write_piece(piece), None, piece["target"])
                except Exception as exc:
                    found = (0, 0, f"{type(exc).__name__}: {exc}", None)
                yield pa.RecordBatch.from_pylist([dict(zip(names, (piece["path"], piece["member"], *found)))], schema)

    written = pieces.mapInArrow(run, "path string, member string, n_rows long, n_columns int, error string, dataset_path string")
    failed = F.max("error").isNotNull()
    sources = written.groupBy("path", "member").agg(
        F.when(failed, "error").otherwise("converted").alias("status"), F.when(failed, 0).otherwise(F.sum("n_rows")).alias("n_rows"),
        F.when(failed, 0).otherwise(F.max("n_columns")).alias("n_columns"), F.max("error").alias("error"),
        F.when(~failed, F.max("dataset_path")).alias("dataset_path"))
    return saved(sources.withColumn("parquet_name", source_parquet_name()).select(*[f.name for f in WRITE_SCHEMA]), "outcomes")


def _file_of(piece: str = "piece"):
    """A piece's file name within its source's dataset."""
    return F.format_string("part-%05d.snappy.parquet", piece)


def _in_order(column: str, of: str = "column_no"):
    """The group's values of ``column`` as an array sorted by ``of``."""
    return F.transform(F.array_sort(F.collect_list(F.struct(of, column))), lambda pair: pair[column])


def conversion_plan(counts: DataFrame, out_dir: str) -> DataFrame:
    """Per source with a header: its inferred column types and the folder its dataset goes to."""
    types = column_counts(counts).withColumn("type", fitting_type())
    plan = saved(types.groupBy("path", "member").agg(_in_order("type").alias("kinds")).withColumn("name", source_parquet_name()), "types")
    # Sources sharing a name keep the plain folder for the first; the rest go to folders of their own.
    first = plan.groupBy("name").agg(F.min(F.struct("path", "member")).alias("first"))
    own = F.when(F.struct("path", "member") == F.col("first"), "").otherwise(
        F.concat(F.sha2(F.to_json(F.struct("path", "member")), 256), F.lit("/")))
    return saved(plan.join(first, "name").select("path", "member", "kinds", F.concat(F.lit(out_dir + "/"), own, "name").alias("target")), "plan")


def convert_pieces(pieces: DataFrame, out_dir: str) -> DataFrame:
    """Convert every source that ``pieces`` are cut from into its own dataset; one outcome row per source.

    The result carries ``dataset_path`` (NULL on error) besides the outcome columns.
    """
    plan = conversion_plan(piece_counts(pieces), out_dir.rstrip("/"))
    return write_pieces(pieces.join(plan, ["path", "member"], "left").withColumns({"file": _file_of(), "with_origin": F.lit(False)}))


def convert_sources(spark: SparkSession, sources: DataFrame, out_dir: str) -> DataFrame:
    """Convert every CSV source (path, member, content); see :func:`convert_pieces`."""
    return convert_pieces(source_pieces(sources), out_dir)


def unite_by_header(spark: SparkSession, sources: DataFrame, out_dir: str) -> DataFrame:
    """Combine sources with the same header into one typed dataset, each row with its ``path`` and ``member``.

    Types fit the cells of all these sources. Each source becomes files in its header's folder;
    one that fails is left out. Returns ``columns``, ``types``, ``n_sources`` and ``n_rows`` per header.
    """
    pieces = source_pieces(sources)
    headers = saved(column_counts(piece_counts(pieces)).groupBy("path", "member").agg(
        _in_order("column_name").alias("columns"), F.array_sort(F.collect_list(F.struct("column_no", *COUNTS))).alias("counts")), "headers")
    types = (headers.select("columns", F.inline("counts")).groupBy("columns", "column_no")
             .agg(*[F.sum(c).alias(c) for c in COUNTS]).withColumn("type", fitting_type())
             .groupBy("columns").agg(_in_order("type").alias("kinds")))
    target = F.concat(F.lit(out_dir.rstrip("/") + "/"), F.sha2(F.to_json("columns"), 256))
    plan = saved(headers.select("path", "member", "columns").join(types, "columns").withColumn("target", target), "plan")
    own = F.concat(F.sha2(F.to_json(F.struct("path", "member")), 256), F.lit("-"), _file_of())
    written = write_pieces(pieces.join(plan.drop("columns"), ["path", "member"]).withColumns({"file": own, "with_origin": F.lit(True)}))
    return (written.where("status = 'converted'").join(plan, ["path", "member"]).groupBy("columns", F.col("kinds").alias("types"))
            .agg(F.count("*").alias("n_sources"), F.sum("n_rows").alias("n_rows")))


# --- records -----------------------------------------------------------------------------

def _json_value(value: str | None, kind: str):
    """A cell as the JSON value of its column's type; a number too large for a double stays too large for one."""
    if value is None or value in NULL_TOKENS:
        return None
    if kind == "bigint":
        return int(value)
    if kind == "double":
        number = float(value)
        return number if math.isfinite(number) else 10 ** 400 * (1 if number > 0 else -1)
    return value.lower() == "true" if kind == "boolean" else value


def repeated_names(names: list[str]) -> list[str]:
    """Header names with '.1', '.2' and so on after those that occurred before."""
    used, out = set(), []
    for name in names:
        new, n = name, 0
        while new in used or (n and new in names):
            n += 1
            new = f"{name}.{n}"
        used.add(new)
        out.append(new)
    return out


def json_records(pieces: DataFrame, out_dir: str) -> DataFrame:
    """(path, member, row_no, record): every data record as a JSON object with typed values, numbered within its source.

    Each piece's records also go to a file of JSON Lines in its source's folder under ``out_dir``. The
    tasks write these files themselves, as Spark's writer would have the driver move the folders one by one.
    """
    counts = saved(piece_counts(pieces), "counts")
    kinds = column_counts(counts).withColumn("type", fitting_type()).groupBy("path", "member").agg(_in_order("type").alias("kinds"))
    before = Window.partitionBy("path", "member").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.where("column_no = 1").select("path", "member", "piece", "n_rows", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("before"))
    source = F.concat(source_parquet_name(), F.lit("-"), F.sha2(F.to_json(F.struct("path", "member")), 256))
    plan = saved(starts.join(kinds, ["path", "member"]).withColumn("target", F.concat(F.lit(f"{out_dir.rstrip('/')}/source="), source)), "plan")
    schema = pa.schema([("path", pa.string()), ("member", pa.string()), ("row_no", pa.int64()), ("record", pa.string())])

    def run(batches):
        for batch in batches:
            for piece in batch.to_pylist():
                names, kinds, row_no = repeated_names(piece["columns"]), piece["kinds"], piece["before"]
                if not piece["n_rows"]:
                    continue
                fs, folder = pafs.FileSystem.from_uri(arrow_uri(piece["target"]))
                fs.create_dir(folder, recursive=True)
                with fs.open_output_stream(f"{folder}/part-{piece['piece']:05d}.txt") as lines:
                    for columns in row_groups(piece, 10_000):
                        records = [json.dumps({n: _json_value(v, k) for n, v, k in zip(names, row, kinds)}, ensure_ascii=False) for row in zip(*columns)]
                        lines.write("".join(f"{record}\n" for record in records).encode())
                        n = len(records)
                        yield pa.RecordBatch.from_arrays([pa.array([piece["path"]] * n), pa.array([piece["member"]] * n),
                                                          pa.array(range(row_no + 1, row_no + n + 1), pa.int64()), pa.array(records, pa.string())], schema=schema)
                        row_no += n

    # Saved, so that each file is written once.
    return saved(pieces.join(plan, ["path", "member", "piece"]).mapInArrow(run, "path string, member string, row_no long, record string"), "records")
