"""Per-sensor and per-snapshot operators over snapshot readings.

Latest-state and archive selection use ``max_by`` over an ordering struct, which
aggregates partially on the map side, so a sensor holding a large share of the readings
costs no more than one row per partition before the shuffle. Run detection (congestion
episodes) orders each sensor's readings within a calendar day and links days through a
small per-sensor-day summary, so no task ever holds a sensor's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


LATEST_STATE_COLUMNS = ("idelem", "fecha_hora", "snapshot_path", "pm_pos", "intensidad", "ocupacion",
                        "nivelServicio", "subarea", "descripcion")
ARCHIVE_COLUMNS = ("idelem", "fecha_hora", "snapshot_path", "pm_pos", "intensidad", "ocupacion", "carga",
                   "nivelServicio", "velocidad", "subarea", "error")


def _winner_key(*leading: str):
    """Ordering struct: greater leading columns win, then later landing, greater path, smaller pm_pos."""
    return F.struct(*[F.col(c) for c in leading], F.col("modificationTime"), F.col("snapshot_path"),
                    (-F.col("pm_pos")).alias("neg_pos"))


def pick_winners(rows: DataFrame, keys: list[str], order_cols: list[str], columns: tuple[str, ...]) -> DataFrame:
    """One row per key: the row with the greatest ordering struct, columns copied."""
    payload = F.struct(*[F.col(c) for c in columns if c not in keys], F.col("modificationTime"))
    best = rows.groupBy(*keys).agg(F.max_by(payload, _winner_key(*order_cols)).alias("__w"))
    return best.select(*keys, "__w.*")


def sensor_latest_state(readings: DataFrame) -> DataFrame:
    """Per sensor, its most recent reading; needs ``modificationTime`` on the readings.

    The result keeps ``modificationTime`` so it can be merged again with later snapshots.
    """
    kept = readings.where(F.col("idelem").isNotNull() & F.col("fecha_hora").isNotNull())
    return pick_winners(kept, ["idelem"], ["fecha_hora"], LATEST_STATE_COLUMNS)


def readings_archive(readings: DataFrame) -> DataFrame:
    """One row per (sensor, time): the copy from the latest-landed snapshot."""
    kept = readings.where(F.col("idelem").isNotNull() & F.col("fecha_hora").isNotNull())
    return pick_winners(kept, ["idelem", "fecha_hora"], [], ARCHIVE_COLUMNS)


def congested_points(readings: DataFrame, min_level: float = 2) -> DataFrame:
    """Congested readings collapsed per (sensor, instant): reading count and peak occupancy."""
    kept = readings.where(F.col("idelem").isNotNull() & F.col("fecha_hora").isNotNull()
                          & (F.col("nivelServicio") >= min_level))
    return kept.groupBy("idelem", "fecha_hora").agg(F.count("*").alias("n"), F.max("ocupacion").alias("mx"))


def episodes_from_points(points: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Maximal runs of (sensor, instant, n, mx) points with no gap over ``gap_minutes``."""
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    pts = points.withColumn("day", F.to_date("fecha_hora"))
    in_day = Window.partitionBy("idelem", "day").orderBy("fecha_hora")
    pts = pts.withColumn("prev", F.lag("fecha_hora").over(in_day))
    # Per sensor-day: last instant, carried to the next day the sensor has points.
    days = pts.groupBy("idelem", "day").agg(
        F.max("fecha_hora").alias("last"),
        F.max(F.when(F.col("prev").isNotNull() & (F.col("fecha_hora") - F.col("prev") > gap),
                     F.col("fecha_hora"))).alias("last_inner_start"),
        F.min("fecha_hora").alias("first"))
    by_day = Window.partitionBy("idelem").orderBy("day")
    days = days.withColumn("prev_last", F.lag("last").over(by_day))
    first_starts = (F.col("prev_last").isNull()) | (F.col("first") - F.col("prev_last") > gap)
    days = days.withColumn("day_last_start",
                           F.coalesce(F.col("last_inner_start"), F.when(first_starts, F.col("first"))))
    carried = Window.partitionBy("idelem").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("carried_start", F.max("day_last_start").over(carried))
    pts = pts.join(days.select("idelem", "day", "prev_last", "carried_start"), ["idelem", "day"])
    prev_any = F.coalesce(F.col("prev"), F.col("prev_last"))
    is_start = prev_any.isNull() | (F.col("fecha_hora") - prev_any > gap)
    running = Window.partitionBy("idelem", "day").orderBy("fecha_hora").rowsBetween(Window.unboundedPreceding, 0)
    pts = pts.withColumn("__start_here", F.when(is_start, F.col("fecha_hora")))
    pts = pts.withColumn("episode_start",
                         F.coalesce(F.max("__start_here").over(running), F.col("carried_start")))
    return (pts.groupBy("idelem", F.col("episode_start").alias("start_time"))
            .agg(F.max("fecha_hora").alias("end_time"), F.sum("n").alias("n_readings"),
                 F.max("mx").alias("max_ocupacion")))


def congestion_episodes(readings: DataFrame, min_level: float = 2, gap_minutes: int = 10) -> DataFrame:
    """Per sensor, runs of readings at service level >= ``min_level`` with gaps <= ``gap_minutes``."""
    return episodes_from_points(congested_points(readings, min_level), gap_minutes)


def stale_readings(readings: DataFrame, max_lag_minutes: int = 15) -> DataFrame:
    """Readings older than their snapshot's newest reading by more than ``max_lag_minutes``."""
    per_file = readings.groupBy(F.col("snapshot_path").alias("__p")).agg(F.max("fecha_hora").alias("snapshot_max"))
    joined = readings.where(F.col("fecha_hora").isNotNull()).join(per_file, F.col("snapshot_path") == F.col("__p"), "inner")
    lag_micros = F.unix_micros("snapshot_max") - F.unix_micros("fecha_hora")
    cutoff = F.col("snapshot_max") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(max_lag_minutes))
    return (joined.where(F.col("fecha_hora") < cutoff)
            .select("snapshot_path", "pm_pos", "idelem", "fecha_hora", "snapshot_max",
                    F.floor(lag_micros / 1_000_000).cast("bigint").alias("lag_seconds")))


def snapshot_coverage(raw: DataFrame, readings: DataFrame, points: DataFrame) -> DataFrame:
    """Per landed file: parsed flag, records, sensors, NULL keys, sensors without a point."""
    point_ids = points.select(F.col("id").alias("__pid")).distinct().withColumn("__known", F.lit(True))
    flagged = readings.join(point_ids, F.col("idelem") == F.col("__pid"), "left")
    per_file = flagged.groupBy("snapshot_path").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("idelem").alias("n_sensors"),
        F.count_if(F.col("idelem").isNull()).alias("n_null_idelem"),
        F.count_distinct(F.when(F.col("idelem").isNotNull() & F.col("__known").isNull(), F.col("idelem")))
        .alias("n_unmatched"),
        F.max("fecha_hora").alias("max_fecha_hora"))
    files = raw.groupBy("snapshot_path").agg(F.first("modificationTime").alias("modificationTime"),
                                              F.bool_and("parsed").alias("parsed"))
    out = files.join(per_file, "snapshot_path", "left")
    return out.select("snapshot_path", "modificationTime", "parsed",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_records", "n_sensors", "n_null_idelem", "n_unmatched")],
                      "max_fecha_hora")


def approx_sensors_per_minute(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sensors per minute (HyperLogLog++, relative error ``rsd``)."""
    kept = readings.where(F.col("idelem").isNotNull() & F.col("fecha_hora").isNotNull())
    return (kept.groupBy(F.date_trunc("minute", "fecha_hora").alias("minuto"))
            .agg(F.approx_count_distinct("idelem", rsd).cast("double").alias("sensors_estimate")))


def subarea_flow_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of flow per subarea, with exact counts."""
    kept = readings.where(F.col("intensidad").isNotNull())
    q = F.percentile_approx("intensidad", [0.5, 0.9], accuracy)
    return (kept.groupBy("subarea").agg(F.count("*").alias("n_values"), q.alias("__q"))
            .select("subarea", "n_values", F.col("__q")[0].alias("flow_p50"), F.col("__q")[1].alias("flow_p90")))


def unmatched_sensor_keys(readings: DataFrame, history: DataFrame, points: DataFrame) -> DataFrame:
    """Sensor ids with no measuring point, per source, with their row counts."""
    snap = readings.where(F.col("idelem").isNotNull()).groupBy(F.col("idelem").alias("sensor_id")).count()
    hist = history.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("sensor_id")).count()
    counts = (snap.select(F.lit("snapshot").alias("source"), "sensor_id", F.col("count").alias("n_rows"))
              .unionByName(hist.select(F.lit("history").alias("source"), "sensor_id",
                                       F.col("count").alias("n_rows"))))
    point_ids = points.select(F.col("id").alias("__pid")).distinct()
    return counts.join(point_ids, F.col("sensor_id") == F.col("__pid"), "left_anti")


def duplicate_point_keys(points: DataFrame) -> DataFrame:
    """Point ids listed more than once, with how many distinct versions they have."""
    versions = points.groupBy(*points.columns).count()
    return (versions.groupBy("id").agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
            .where(F.col("n_rows") >= 2))


def snapshot_presence(readings: DataFrame) -> DataFrame:
    """Per sensor: in how many snapshots with readings it appears, out of all of them.

    ``first_seen`` and ``last_seen`` are its earliest and latest non-NULL reading times.
    """
    total = readings.select(F.count_distinct("snapshot_path")).scalar()
    per_sensor = (readings.where(F.col("idelem").isNotNull()).groupBy("idelem")
                  .agg(F.count_distinct("snapshot_path").alias("n_snapshots_seen"),
                       F.min("fecha_hora").alias("first_seen"), F.max("fecha_hora").alias("last_seen")))
    return per_sensor.select("idelem", "n_snapshots_seen", total.alias("n_snapshots_total"),
                             (F.col("n_snapshots_seen") / total).alias("presence_ratio"),
                             "first_seen", "last_seen")


def district_congestion_share(archive: DataFrame, points: DataFrame, min_level: float = 2,
                              max_hold_minutes: int = 10) -> DataFrame:
    """Per district and hour, how long its sensors' levels are known and how much of that is congested.

    A level holds until the sensor's next reading, for ``max_hold_minutes`` at most. Held time is
    split at full hours. A sensor counts once in every district its points name, and in the
    NULL district without any.
    """
    minutes = 60_000_000
    start = F.unix_micros("fecha_hora")
    hold, of_day = max_hold_minutes * minutes, lambda time: F.floor(time / (1440 * minutes))
    # A sensor's days are put in order one by one. A reading soon after midnight also ends the last level of the day before.
    following = F.lead("start").over(Window.partitionBy("idelem", "day").orderBy("start"))
    held = (archive.where(F.col("nivelServicio").isNotNull() & F.col("fecha_hora").isNotNull())
            .select("idelem", start.alias("start"), (F.col("nivelServicio") >= min_level).alias("congested"))
            .withColumn("day", F.explode(F.sequence(of_day(F.col("start") - hold), of_day(F.col("start")))))
            .withColumn("end", F.least(following, F.col("start") + hold)).where(F.col("day") == of_day(F.col("start"))))
    hour = 60 * minutes
    parts = (held.withColumn("h", F.explode(F.sequence(F.floor(F.col("start") / hour), F.floor((F.col("end") - 1) / hour))))
             .withColumn("time", (F.least("end", (F.col("h") + 1) * hour) - F.greatest("start", F.col("h") * hour)) / minutes)
             .groupBy("idelem", "h").agg(F.sum("time").alias("time"), F.sum(F.when(F.col("congested"), F.col("time")).otherwise(0.0)).alias("slow")))
    districts = points.select(F.col("id").alias("idelem"), "distrito").distinct()
    return (parts.join(districts, "idelem", "left").groupBy("distrito", F.timestamp_micros(F.col("h") * hour).alias("hour"))
            .agg(F.sum("time").alias("sensor_minutes"), F.sum("slow").alias("congested_minutes"))
            .withColumn("share", F.col("congested_minutes") / F.col("sensor_minutes")))
