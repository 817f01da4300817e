"""Analytics over the loaded monthly history (rows with ``ts``, ``year`` and ``month``).

Means are carried as (sum, count) pairs wherever rows are combined in stages, so every
aggregation can run partially before its shuffle and a sensor holding a large share of
the rows never becomes one oversized group. Trailing-window work partitions by sensor and
day, with the last hour of the previous day copied in as context rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators import quality

SLOTS_PER_DAY = 96
HOUR_MICROS = 3_600_000_000


def _timed(history: DataFrame) -> DataFrame:
    return history.where(F.col("ts").isNotNull())


def _mean(sum_col: str, count_col: str):
    return F.when(F.col(count_col) > 0, F.col(sum_col) / F.col(count_col))


def load_summary(loaded: DataFrame) -> DataFrame:
    """Rows and earliest and latest parsed time per (year, month) partition."""
    return loaded.groupBy("year", "month").agg(F.count("*").alias("filas"), F.min("ts").alias("ts_min"),
                                               F.max("ts").alias("ts_max"))


def export_summary(history: DataFrame) -> DataFrame:
    """Mean flow and occupancy per (raw ``fecha`` text, sensor), newest text first."""
    return (history.groupBy("fecha", "id")
            .agg(F.avg("intensidad").alias("intensidad_media"), F.avg("ocupacion").alias("ocupacion_media"))
            .orderBy(F.desc_nulls_last("fecha"), F.asc_nulls_last("id")))


def daily_sensor_summary(loaded: DataFrame) -> DataFrame:
    return (_timed(loaded).groupBy("id", F.to_date("ts").alias("day"))
            .agg(F.count("*").alias("n_rows"), F.avg("intensidad").alias("intensidad_media"),
                 F.avg("ocupacion").alias("ocupacion_media")))


def quality_report(loaded: DataFrame) -> DataFrame:
    """Per monthly file: unparsed times and out-of-range occupancy."""
    rules = [quality.not_null("ts"), quality.between("ocupacion", 0, 100)]
    return quality.validation_report(loaded, rules, ["zip_name"])


def duplicate_intervals(loaded: DataFrame) -> DataFrame:
    """(sensor, time) pairs with several rows, and whether their measures disagree."""
    measures = ["intensidad", "ocupacion", "carga", "vmed", "error"]
    versions = _timed(loaded).groupBy("id", "ts", *measures).count()
    return (versions.groupBy("id", "ts").agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
            .where(F.col("n_rows") >= 2)
            .withColumn("conflicting", F.col("n_versions") > 1))


def coverage_gaps(loaded: DataFrame) -> DataFrame:
    """Per sensor and day: rows, filled quarter-hour slots and missing slots."""
    slot = (F.hour("ts") * 4 + F.floor(F.minute("ts") / 15)).cast("int")
    per_slot = _timed(loaded).groupBy("id", F.to_date("ts").alias("day"), slot.alias("slot")).count()
    return (per_slot.groupBy("id", "day")
            .agg(F.sum("count").alias("n_rows"), F.count("*").cast("int").alias("filled_slots"))
            .withColumn("missing_slots", (F.lit(SLOTS_PER_DAY) - F.col("filled_slots")).cast("int")))


def rolling_hour_flow(loaded: DataFrame) -> DataFrame:
    """Per distinct (sensor, time): rows and mean flow over the trailing hour (ts - 60 min, ts]."""
    per_instant = _timed(loaded).groupBy("id", "ts").agg(
        F.count("*").alias("c"), F.sum("intensidad").alias("s"), F.count("intensidad").alias("k"))
    base = per_instant.withColumn("bucket", F.to_date("ts")).withColumn("ctx", F.lit(False))
    # Rows of the last hour of a day also serve as context for the first hour of the next.
    context = (per_instant.where(F.hour("ts") == 23)
               .withColumn("bucket", F.date_add(F.to_date("ts"), 1)).withColumn("ctx", F.lit(True)))
    rows = base.unionByName(context).withColumn("t_us", F.unix_micros(F.col("ts").cast("timestamp")))
    w = Window.partitionBy("id", "bucket").orderBy("t_us").rangeBetween(-(HOUR_MICROS - 1), 0)
    out = (rows.withColumn("rows_60min", F.sum("c").over(w))
           .withColumn("__s", F.sum("s").over(w)).withColumn("__k", F.sum("k").over(w))
           .where(~F.col("ctx")))
    return out.select("id", "ts", "rows_60min", _mean("__s", "__k").alias("flow_mean_60min"))


def hour_of_day_profile(loaded: DataFrame) -> DataFrame:
    day_type = F.when(F.dayofweek("ts").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    return (_timed(loaded).groupBy("id", day_type.alias("day_type"), F.hour("ts").alias("hour"))
            .agg(F.count("*").alias("n_rows"), F.avg("intensidad").alias("intensidad_media"),
                 F.avg("ocupacion").alias("ocupacion_media")))


def month_over_month(loaded: DataFrame) -> DataFrame:
    """Per sensor and partition month: mean flow beside the previous calendar month's."""
    monthly = (loaded.where(F.col("intensidad").isNotNull())
               .groupBy("id", "year", "month").agg(F.avg("intensidad").alias("intensidad_media"))
               .withColumn("__m", F.col("year") * 12 + F.col("month") - 1))
    prev = monthly.select(F.col("id").alias("__pid"), (F.col("__m") + 1).alias("__pm"),
                          F.col("intensidad_media").alias("prev_intensidad_media"))
    joined = monthly.join(prev, (F.col("id") == F.col("__pid")) & (F.col("__m") == F.col("__pm")), "left")
    return joined.select("id", "year", "month", "intensidad_media", "prev_intensidad_media",
                         (F.col("intensidad_media") - F.col("prev_intensidad_media")).alias("change"))


def flow_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of flow per sensor, exact counts."""
    q = F.percentile_approx("intensidad", [0.5, 0.9, 0.99], accuracy)
    return (history.where(F.col("intensidad").isNotNull()).groupBy("id")
            .agg(F.count("*").alias("n_values"), q.alias("__q"))
            .select("id", "n_values", *[F.col("__q")[i].alias(n)
                                        for i, n in enumerate(("flow_p50", "flow_p90", "flow_p99"))]))


def distinct_sensors_per_day(loaded: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (_timed(loaded).groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("sensors_estimate")))


def district_hourly_flow(loaded: DataFrame, points: DataFrame) -> DataFrame:
    """Hourly mean flow per district; a point id listed k times counts its rows k times."""
    per_hour = _timed(loaded).groupBy(
        "id", F.date_trunc("hour", F.col("ts").cast("timestamp")).cast("timestamp_ntz").alias("hour")).agg(
        F.count("*").alias("c"), F.sum("intensidad").alias("s"), F.count("intensidad").alias("k"))
    dim = points.select(F.col("id").alias("__pid"), "distrito")
    joined = per_hour.join(dim, F.col("id") == F.col("__pid"), "left")
    return (joined.groupBy("distrito", "hour").agg(F.sum("c").alias("n_rows"), F.sum("s").alias("__s"),
                                                   F.sum("k").alias("__k"))
            .select("distrito", "hour", "n_rows", _mean("__s", "__k").alias("intensidad_media")))


def top_sensors_per_district(history: DataFrame, points: DataFrame, n: int = 3) -> DataFrame:
    """The n sensors with the highest mean flow in each district (NULL district included)."""
    means = (history.groupBy("id").agg(F.avg("intensidad").alias("intensidad_media"))
             .where(F.col("intensidad_media").isNotNull()))
    districts = points.select(F.col("id").alias("__pid"), "distrito").distinct()
    joined = means.join(districts, F.col("id") == F.col("__pid"), "left")
    w = Window.partitionBy("distrito").orderBy(F.desc("intensidad_media"), F.asc("id"))
    ranked = joined.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("distrito", "rank", "id", "intensidad_media")


def error_rate(loaded: DataFrame) -> DataFrame:
    """Per sensor and partition month: rows, rows the feed flagged faulty, and their share.

    The feed's ``error`` code is compared trimmed and upper-cased, so ``' s'`` counts as ``'S'``.
    """
    faulty = F.upper(F.trim(F.col("error"))) == "S"
    return (loaded.groupBy("id", "year", "month")
            .agg(F.count("*").alias("n_rows"), F.count_if(faulty).alias("n_faulty"))
            .withColumn("faulty_share", F.col("n_faulty") / F.col("n_rows")))


def regular_series(loaded: DataFrame, max_gap_hours: int = 2) -> DataFrame:
    """Each sensor's flow in every quarter-hour from its first to its last measured one.

    A quarter-hour's measured flow is the mean over its rows. Gaps between measured quarter-hours
    at most ``max_gap_hours`` apart are filled along a straight line; longer ones stay NULL. Rows
    are brought down to quarter-hours before they are put in order, so a sensor with very many
    rows has no more to order than others.
    """
    step = F.expr("INTERVAL 15 MINUTES")
    measured = (_timed(loaded).where((F.col("intensidad") >= 0) & ~F.isnan("intensidad"))
                .groupBy("id", F.window("ts", "15 minutes").start.alias("start")).agg(F.avg("intensidad").alias("flow")))
    order = Window.partitionBy("id").orderBy("start")
    gaps = measured.select("id", "start", "flow", F.lead("start").over(order).alias("until"), F.lead("flow").over(order).alias("next_flow"))
    last = F.coalesce(F.col("until") - step, F.col("start"))
    slots = gaps.select("*", F.posexplode(F.sequence("start", last, step)).alias("n", "slot"))
    steps = F.timestamp_diff("MINUTE", F.col("start"), F.col("until")) / 15
    between = F.col("flow") + (F.col("next_flow") - F.col("flow")) * F.col("n") / steps
    filled = F.greatest(F.least("flow", "next_flow"), F.least(F.greatest("flow", "next_flow"), between))
    short = steps <= 4 * max_gap_hours
    return slots.select("id", "slot", F.when(F.col("n") == 0, F.col("flow")).when(short, filled).alias("intensidad"),
                        F.when(F.col("n") == 0, "measured").when(short, "filled").otherwise("missing").alias("origin"))
