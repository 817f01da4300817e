"""Monthly lists of measuring points, published as ``pmed_YYYY-MM.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.text import to_key, to_number
from sensorlake.sources.files import scan_columns

POINT_COLUMNS = ("id", "cod_cent", "descripcion", "tipo_elem", "distrito", "barrio", "longitud", "latitud")
_LIST_NAME = r"(?:^|/)pmed_([0-9]{4}-(?:0[1-9]|1[0-2]))\.csv$"


def read_point_lists(files: DataFrame) -> DataFrame:
    """Typed data lines of every list, with its ``path``, its ``month`` (first day) and ``row_no``."""
    lists = files.where(F.col("path").rlike(_LIST_NAME)).select("path", F.lit("").alias("member"), "content")
    typed = {"id": to_key("id"), "distrito": to_key("distrito").try_cast("int"),
             "longitud": to_number("longitud"), "latitud": to_number("latitud")}
    return scan_columns(lists, POINT_COLUMNS).select(
        "path", F.to_date(F.regexp_extract("path", _LIST_NAME, 1), "yyyy-MM").alias("month"), "row_no",
        *[typed.get(name, F.col(name)).alias(name) for name in POINT_COLUMNS])


def newest_points(lines: DataFrame) -> DataFrame:
    """The lines of each folder's newest list that has any."""
    lines = lines.withColumn("folder", F.regexp_replace("path", "[^/]*$", ""))
    newest = lines.groupBy("folder").agg(F.max("month").alias("month"))
    return lines.join(newest, ["folder", "month"], "left_semi").select(*POINT_COLUMNS)


def point_versions(lines: DataFrame) -> DataFrame:
    """Each point's attributes as versions, valid from ``valid_from`` up to, not including, ``valid_to``.

    A version lasts while successive lists name the point with the same attributes; the one in the
    latest list has no end. Of several lines for a point in a month, the last of the greatest path counts.
    """
    attributes = POINT_COLUMNS[1:]
    # One row for each month with a list.
    months = lines.select("month").distinct().select(
        "month", F.row_number().over(Window.orderBy("month")).alias("place"),
        F.lead("month").over(Window.orderBy("month")).alias("next_month"))
    monthly = (lines.where(F.col("id").isNotNull()).groupBy("id", "month")
               .agg(F.max_by(F.struct(*attributes), F.struct("path", "row_no")).alias("point")).join(months, "month"))
    by_month = Window.partitionBy("id").orderBy("place")
    goes_on = ((F.lag("place").over(by_month) == F.col("place") - 1)
               & F.lag("point").over(by_month).eqNullSafe(F.col("point")))
    runs = (monthly.withColumn("starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("version", F.sum("starts").over(by_month)))
    return (runs.groupBy("id", "version")
            .agg(F.min("month").alias("valid_from"), F.max_by("next_month", "place").alias("valid_to"),
                 F.first("point").alias("point"))
            .select("id", "valid_from", "valid_to", "point.*"))
