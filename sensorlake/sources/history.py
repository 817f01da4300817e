"""Monthly traffic history: the rows of the ``;``-separated CSV inside each ``MM-YYYY.zip``.

Loading adds ``ts``, the interval time parsed from the ``fecha`` text, and the ``year`` and
``month`` of the file the row came from (late rows stay with their file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.text import to_key, to_number
from sensorlake.functions.times import HISTORY_TIME_FORMATS, parse_history_time
from sensorlake.sources.files import scan_columns

HISTORY_COLUMNS = ("id", "fecha", "tipo_elem", "intensidad", "ocupacion", "carga", "vmed", "error",
                   "periodo_integracion", "zip_name")
_ZIP_NAME = r"(?i)([0-9]{1,2})-([0-9]{4})\.zip$"


def month_of_file(zip_name: str = "zip_name") -> tuple:
    """(year, month) columns taken from a file name such as ``07-2025.zip``."""
    c = F.col(zip_name)
    return (F.regexp_extract(c, _ZIP_NAME, 2).try_cast("int").alias("year"),
            F.regexp_extract(c, _ZIP_NAME, 1).try_cast("int").alias("month"))


def with_load_columns(history: DataFrame, formats: tuple[str, ...] = HISTORY_TIME_FORMATS) -> DataFrame:
    """History rows with ``ts`` (zone-less) and the file's ``year`` and ``month``."""
    year, month = month_of_file()
    loaded = history.select(*HISTORY_COLUMNS, parse_history_time("fecha", formats).alias("ts"), year, month)
    # Spark would parse each time again for every filter on it. It doesn't copy what an explode gives.
    return loaded.withColumn("ts", F.explode(F.array("ts")))


def read_month_zips(zips: DataFrame) -> DataFrame:
    """Typed history rows of the first CSV member of each monthly ZIP file."""
    names = HISTORY_COLUMNS[:-1]
    rows = scan_columns(zips.withColumn("member", F.lit("")), names, encoding="utf-8", sep=";", zipped=True)
    kinds = {"id": to_key("id"), "periodo_integracion": to_key("periodo_integracion").try_cast("int"),
             **{n: to_number(n) for n in ("intensidad", "ocupacion", "carga", "vmed")}}
    return rows.select(*[kinds.get(n, F.col(n)).alias(n) for n in names], F.element_at(F.split("path", "/"), -1).alias("zip_name"))


def month_file_name(year: int, month: int) -> str:
    return f"{month:02d}-{year:04d}.zip"
