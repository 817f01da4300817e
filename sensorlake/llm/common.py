"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Dataset ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``df`` as read back from a new folder under the shared checkpoint folder, and that folder.

    Later steps then read one fixed set of rows, and a lost executor costs no recomputation
    of what came before.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` as ``written`` reads it back; its folder stays, as results are read from it later."""
    return written(df, label)[0]


def remove_written(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``written`` made in this run, once nothing reads it any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over all shuffle partitions, for steps whose few bytes make much work and would otherwise share a task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is worked out once however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8; ``bytes.split`` separates at exactly the characters WORD excludes."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def texts(batch: pa.RecordBatch, column: str = "text", at_once: int = 256) -> Iterator[tuple[int, str | None]]:
    """(row number, text) of a batch, turning only a few texts at a time into Python strings."""
    values = batch.column(column)
    for start in range(0, len(values), at_once):
        for i, text in enumerate(values.slice(start, at_once).to_pylist()):
            yield start + i, text


def by_key(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``rows`` rows that never cut a key's run."""
    import pyarrow.compute as pc

    held: list[pa.Table] = []
    n = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if n >= rows:
            same = pc.equal(table[key], held[-1][key][-1])
            cut = pc.index(same, False).as_py()
            cut = table.num_rows if cut < 0 else cut
            held.append(table.slice(0, cut))
            if cut == table.num_rows:
                n += cut
                continue
            yield pa.concat_tables(held)
            held, n, table = [], 0, table.slice(cut)
        held.append(table)
        n += table.num_rows
    if held:
        yield pa.concat_tables(held)
