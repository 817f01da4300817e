"""Analytics over snapshot readings: enrichment, trailing windows, summaries and top-k.

All of these are declarative DataFrame plans. Trailing windows are a single filter
``time >= as_of - lookback`` (inclusive, no upper bound, NULL times dropped) that Catalyst
pushes towards the scan; ``as_of`` defaults to the latest reading time, computed as a
scalar subquery inside the same plan rather than collected to the driver. Top-k is an
ordered limit, planned as ``TakeOrderedAndProject`` (a per-partition heap, then a merge
of k rows per partition), so it never sorts the whole input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import minute_bucket


def _as_of_column(df: DataFrame, time_col: str, as_of) -> Column:
    if as_of is None:
        return df.select(F.max(time_col)).scalar()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of)
    raise TypeError(f"as_of must be a timestamp, text or Column, not {type(as_of).__name__}")


def recent(df: DataFrame, time_col: str = "fecha_hora", lookback_minutes: int = 60, as_of=None) -> DataFrame:
    """Rows with ``time >= as_of - lookback``: inclusive, no upper bound, NULL dropped."""
    cutoff = _as_of_column(df, time_col, as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lookback_minutes))
    return df.where(F.col(time_col) >= cutoff)


def located(df: DataFrame, x: str = "st_x", y: str = "st_y") -> DataFrame:
    """Rows that carry both coordinates."""
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull())


POINT_COLUMNS = ("descripcion", "cod_cent", "distrito", "barrio")


def enrich(readings: DataFrame, points: DataFrame, key: str = "idelem") -> DataFrame:
    """Left join of readings to measuring points on ``idelem = id``.

    Adds ``desc_punto``, ``cod_cent``, ``distrito`` and ``barrio``. Unmatched readings keep
    one row with NULL point columns; a point id listed k times gives k rows.
    """
    dim = points.select(
        F.col("id").alias("__pid"),
        F.col("descripcion").alias("desc_punto"), "cod_cent", "distrito", "barrio",
    )
    return readings.join(dim, F.col(key) == F.col("__pid"), "left").drop("__pid")


def minute_summary(readings: DataFrame) -> DataFrame:
    """Mean flow and occupancy per (minute, subarea, service level); NULL keys group."""
    return (readings
            .groupBy(minute_bucket("fecha_hora").alias("minuto"), "subarea", "nivelServicio")
            .agg(F.avg("intensidad").alias("intensidad_media"), F.avg("ocupacion").alias("ocupacion_media")))


def area_summary(readings: DataFrame, lookback_minutes: int = 120, as_of=None) -> DataFrame:
    """Trailing-window means per (minute, subarea), newest minute first."""
    return (recent(readings, "fecha_hora", lookback_minutes, as_of)
            .groupBy(minute_bucket("fecha_hora").alias("minuto"), "subarea")
            .agg(F.avg("intensidad").alias("intensidad_media"), F.avg("ocupacion").alias("ocupacion_media"))
            .orderBy(F.desc("minuto"), F.asc_nulls_last("subarea")))


def minute_series(readings: DataFrame, lookback_minutes: int = 120, as_of=None) -> DataFrame:
    """Per-minute mean flow over the trailing window, oldest first; empty minutes absent."""
    return (recent(readings, "fecha_hora", lookback_minutes, as_of)
            .groupBy(minute_bucket("fecha_hora").alias("minuto"))
            .agg(F.avg("intensidad").alias("intensidad_media"))
            .orderBy("minuto"))


def latest_readings(readings: DataFrame, lookback_minutes: int = 30, n: int = 50, as_of=None) -> DataFrame:
    """The n newest readings of the trailing window, with a total order for ties."""
    return (recent(readings, "fecha_hora", lookback_minutes, as_of)
            .select("fecha_hora", "idelem", "intensidad", "ocupacion", "nivelServicio", "snapshot_path", "pm_pos")
            .orderBy(F.desc("fecha_hora"), F.asc_nulls_last("idelem"), F.asc("snapshot_path"), F.asc("pm_pos"))
            .limit(n))


def top_sensor_instants(readings: DataFrame, lookback_minutes: int = 60, n: int = 10, as_of=None) -> DataFrame:
    """Top n (sensor, instant) pairs of the trailing window by mean flow."""
    return (recent(readings, "fecha_hora", lookback_minutes, as_of)
            .groupBy("idelem", F.col("fecha_hora").alias("t"))
            .agg(F.avg("intensidad").alias("intensidad_media"))
            .orderBy(F.desc_nulls_last("intensidad_media"), F.asc_nulls_last("idelem"), F.asc("t"))
            .limit(n))


def top_sensors(readings: DataFrame, lookback_minutes: int = 60, n: int = 15, as_of=None) -> DataFrame:
    """Top n sensors of the trailing window by mean flow (``imedia``)."""
    return (recent(readings, "fecha_hora", lookback_minutes, as_of)
            .groupBy("idelem")
            .agg(F.avg("intensidad").alias("imedia"))
            .orderBy(F.desc_nulls_last("imedia"), F.asc_nulls_last("idelem"))
            .limit(n))


def busiest_sensors_located(readings: DataFrame, points: DataFrame, lookback_minutes: int = 60,
                            n: int = 15, as_of=None) -> DataFrame:
    """Top sensors joined to their measuring points, in the top-sensors order."""
    top = top_sensors(readings, lookback_minutes, n, as_of)
    joined = enrich(top, points)
    return (joined.select("idelem", "imedia", "desc_punto", "cod_cent", "distrito", "barrio")
            .orderBy(F.desc_nulls_last("imedia"), F.asc_nulls_last("idelem"),
                     F.asc_nulls_last("desc_punto"), F.asc_nulls_last("cod_cent"),
                     F.asc_nulls_last("distrito"), F.asc_nulls_last("barrio")))


def recent_enriched(readings: DataFrame, points: DataFrame, lookback_minutes: int = 90, n: int = 100,
                    as_of=None) -> DataFrame:
    """The n newest readings of the trailing window with their point's attributes."""
    kept = recent(readings, "fecha_hora", lookback_minutes, as_of).select(
        "fecha_hora", "idelem", "intensidad", "ocupacion", "nivelServicio", "snapshot_path", "pm_pos")
    dim = points.select(F.col("id").alias("__pid"), "descripcion", "distrito", "barrio")
    joined = kept.join(dim, F.col("idelem") == F.col("__pid"), "left")
    return (joined.select("fecha_hora", "idelem", "descripcion", "distrito", "barrio", "intensidad",
                          "ocupacion", "nivelServicio", "snapshot_path", "pm_pos")
            .orderBy(F.desc("fecha_hora"), F.asc_nulls_last("idelem"), F.asc_nulls_last("snapshot_path"),
                     F.asc_nulls_last("pm_pos"), F.asc_nulls_last("descripcion"),
                     F.asc_nulls_last("distrito"), F.asc_nulls_last("barrio"))
            .limit(n))


def _number_text(c: Column) -> Column:
    """Shortest text of a number: integral values without '.0', NULL as 'NA'."""
    integral = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    text = F.when(integral, c.cast("bigint").cast("string")).otherwise(c.cast("string"))
    return F.coalesce(text, F.lit("NA"))


def marker_radius(flow: Column) -> Column:
    """Marker radius: flow / 100 clamped to 3..10, NULL for a missing flow."""
    return F.when(flow.isNotNull(), F.greatest(F.lit(3.0), F.least(F.lit(10.0), flow / 100)))


def marker_label(idelem: Column, time: Column, flow: Column, occupancy: Column, description: Column) -> Column:
    """HTML popup text for a map marker."""
    def part(c: Column) -> Column:
        return F.coalesce(c, F.lit("NA"))
    return F.concat(
        F.lit("<b>idelem:</b> "), part(idelem.cast("string")),
        F.lit("<br><b>hora:</b> "), part(F.date_format(time, "yyyy-MM-dd HH:mm:ss")),
        F.lit("<br><b>intensidad:</b> "), _number_text(flow),
        F.lit("<br><b>ocupación:</b> "), _number_text(occupancy),
        F.lit("<br><b>punto:</b> "), part(description),
    )


def map_markers(readings: DataFrame, lookback_minutes: int = 30, n: int = 1000, as_of=None) -> DataFrame:
    """Up to n located readings of the trailing window, with marker radius and label."""
    kept = located(recent(readings, "fecha_hora", lookback_minutes, as_of))
    return (kept.select(
        F.col("fecha_hora").alias("t"), "idelem", F.col("st_x").alias("lon"), F.col("st_y").alias("lat"),
        "intensidad", "ocupacion", "descripcion",
        marker_radius(F.col("intensidad")).alias("radius"),
        marker_label(F.col("idelem"), F.col("fecha_hora"), F.col("intensidad"), F.col("ocupacion"),
                     F.col("descripcion")).alias("label"))
        .limit(n))


def enriched_preview(enriched: DataFrame, n: int = 20) -> DataFrame:
    """n rows of the enriched view, in a stable order."""
    return (enriched.select("fecha_hora", "idelem", "desc_punto", "intensidad", "ocupacion", "nivelServicio")
            .orderBy(F.desc_nulls_last("fecha_hora"), F.asc_nulls_last("idelem"), F.asc_nulls_last("desc_punto"))
            .limit(n))
