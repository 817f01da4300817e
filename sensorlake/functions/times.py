"""Time parsing for the live feed and the monthly history files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.text import strip_ws

# ISO 8601 date-time with 'T' or a space, optional seconds and fraction, optional offset.
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)

# Formats of the history's ``fecha`` text, tried in this order; single letters let day,
# month and hour have one or two digits. The whole text must match.
HISTORY_TIME_FORMATS = (
    "yyyy-M-d H:m:s",
    "d/M/yyyy H:m:s",
    "yyyy/M/d H:m:s",
    "yyyy-M-d'T'H:m:s",
    "d/M/yyyy",
)
# The shape of text each default format can parse. The shapes are disjoint, so a text is
# handed to the one format that can fit it instead of failing through the others.
_HMS = r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
HISTORY_FORMAT_SHAPES = (
    rf"^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} {_HMS}$",
    rf"^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} {_HMS}$",
    rf"^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}} {_HMS}$",
    rf"^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T{_HMS}$",
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
)


def to_utc_timestamp(c: Column | str) -> Column:
    """ISO date-time text to a UTC timestamp; an offset is applied, no offset means UTC.

    Relies on the session time zone being UTC (see :mod:`sensorlake.session`).
    """
    t = strip_ws(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(ISO_DATETIME_PATTERN), t.try_cast("timestamp"))


def parse_history_time(c: Column | str, formats: tuple[str, ...] = HISTORY_TIME_FORMATS) -> Column:
    """First format that fits the whole text, as a zone-less timestamp; NULL when none fits."""
    col = F.col(c) if isinstance(c, str) else c
    if tuple(formats) == HISTORY_TIME_FORMATS:
        parsed = None
        for shape, fmt in zip(HISTORY_FORMAT_SHAPES, formats):
            branch = F.try_to_timestamp(col, F.lit(fmt))
            parsed = F.when(col.rlike(shape), branch) if parsed is None else parsed.when(col.rlike(shape), branch)
    else:
        parsed = F.coalesce(*[F.try_to_timestamp(col, F.lit(fmt)) for fmt in formats])
    return parsed.cast("timestamp_ntz")


def minute_bucket(c: Column | str, unit: str = "minute") -> Column:
    """Truncate a time to the given unit (minute by default)."""
    return F.date_trunc(unit, F.col(c) if isinstance(c, str) else c)
