"""Live readings held against the published history of the same sensors.

History times are local; the live feed's are UTC, ``utc_offset`` hours behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _live(readings: DataFrame, utc_offset: int) -> DataFrame:
    """Readings that name a sensor, time and flow, with their local time ``ts``."""
    return (readings.dropna(subset=["idelem", "fecha_hora", "intensidad"])
            .withColumn("ts", F.col("fecha_hora") + F.make_dt_interval(hours=F.lit(utc_offset))))


def flow_anomalies(readings: DataFrame, history: DataFrame, k: float = 3, utc_offset: int = 2) -> DataFrame:
    """Readings whose flow is over ``k`` interquartile ranges outside the sensor's quartiles for that hour of day."""
    quartile = "percentile_disc({}) WITHIN GROUP (ORDER BY intensidad)"
    usual = (history.dropna(subset=["id", "ts", "intensidad"])
             .groupBy(F.col("id").alias("idelem"), F.hour("ts").alias("hour"))
             .agg(F.count("*").alias("n_history"), F.expr(quartile.format(0.25)).alias("q1"),
                  F.expr(quartile.format(0.75)).alias("q3")))
    margin = k * (F.col("q3") - F.col("q1"))
    side = (F.when(F.col("intensidad") < F.col("q1") - margin, "low")
            .when(F.col("intensidad") > F.col("q3") + margin, "high"))
    live = _live(readings, utc_offset).withColumn("hour", F.hour("ts"))
    return (live.join(usual, ["idelem", "hour"]).withColumn("side", side).where(F.col("side").isNotNull())
            .select("snapshot_path", "pm_pos", "idelem", "fecha_hora", "hour", "intensidad", "n_history", "q1", "q3", "side"))


def _quarter_hour(ts: str) -> Column:
    return F.floor(F.unix_seconds(F.col(ts).cast("timestamp")) / 900)


def reconcile_flows(readings: DataFrame, history: DataFrame, max_share: float = 0.2, utc_offset: int = 2) -> DataFrame:
    """Per sensor, how far its live and published mean flows differ over the quarter-hours that both have.

    Feeds disagree if their mean difference exceeds ``max_share`` of the greater mean.
    """
    live = (_live(readings, utc_offset).groupBy("idelem", _quarter_hour("ts").alias("slot"))
            .agg(F.avg("intensidad").alias("live")))
    published = (history.dropna(subset=["id", "ts", "intensidad"])
                 .groupBy(F.col("id").alias("idelem"), _quarter_hour("ts").alias("slot"))
                 .agg(F.avg("intensidad").alias("published")))
    return (live.join(published, ["idelem", "slot"]).groupBy("idelem")
            .agg(F.count("*").alias("n_slots"), F.avg("live").alias("live_mean"), F.avg("published").alias("history_mean"),
                 F.avg(F.abs(F.col("live") - F.col("published"))).alias("mean_abs_diff"))
            .withColumn("disagrees", F.col("mean_abs_diff") > max_share * F.greatest("live_mean", "history_mean")))
