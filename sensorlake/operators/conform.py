"""One reading shape for snapshot readings and loaded history, found by column role.

Columns are picked by name in priority order: time from ``ts``, ``fecha_hora`` or ``fecha``;
the sensor key from ``idelem`` or ``id``; x from ``st_x``, ``lon``, ``long`` or ``longitude``;
y from ``st_y``, ``lat`` or ``latitude``. Time, key, flow and occupancy are required; the
error names whichever is missing. Coordinates are passed through unprojected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.times import parse_history_time

TIME_ALIASES = ("ts", "fecha_hora", "fecha")
KEY_ALIASES = ("idelem", "id")
X_ALIASES = ("st_x", "lon", "long", "longitude")
Y_ALIASES = ("st_y", "lat", "latitude")
CONFORMED_COLUMNS = ("source", "time", "idelem", "intensidad", "ocupacion", "nivelServicio", "subarea", "lon", "lat")


def _first_present(df: DataFrame, aliases: tuple[str, ...]) -> str | None:
    present = set(df.columns)
    return next((a for a in aliases if a in present), None)


def _as_wall_clock(df: DataFrame, name: str):
    kind = df.schema[name].dataType
    c = F.col(name)
    if isinstance(kind, T.StringType):
        return parse_history_time(c)
    return c.cast("timestamp_ntz")


def conform(df: DataFrame, source: str) -> DataFrame:
    """Readings of any supported shape as ``source, time, idelem, intensidad, ...``."""
    time_col = _first_present(df, TIME_ALIASES)
    key_col = _first_present(df, KEY_ALIASES)
    missing = [role for role, col in (("time (ts, fecha_hora or fecha)", time_col),
                                      ("key (idelem or id)", key_col)) if col is None]
    missing += [c for c in ("intensidad", "ocupacion") if c not in df.columns]
    if missing:
        raise ValueError(f"{source}: missing required column(s): {', '.join(missing)}")
    x_col, y_col = _first_present(df, X_ALIASES), _first_present(df, Y_ALIASES)

    def optional(name: str | None, kind: str):
        return (F.col(name) if name else F.lit(None)).cast(kind)

    return df.select(
        F.lit(source).alias("source"),
        _as_wall_clock(df, time_col).alias("time"),
        F.col(key_col).cast("bigint").alias("idelem"),
        F.col("intensidad").cast("double").alias("intensidad"),
        F.col("ocupacion").cast("double").alias("ocupacion"),
        optional("nivelServicio" if "nivelServicio" in df.columns else None, "double").alias("nivelServicio"),
        optional("subarea" if "subarea" in df.columns else None, "string").alias("subarea"),
        optional(x_col, "double").alias("lon"),
        optional(y_col, "double").alias("lat"),
    )
