"""Text and number cleaning for feed values.

The feed writes numbers as text and is not always careful about it: ``12d``, ``NaN``,
``n/d`` and decimal commas all occur. A value is a number only when its trimmed text is a
plain signed decimal with an optional fraction and exponent; anything else becomes NULL.
The pattern guard comes first because ``try_cast`` alone would accept ``NaN``,
``Infinity`` and a trailing ``d`` as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing spaces, tabs, carriage returns and newlines (``trim`` strips spaces only).
_EDGE_WS = r"^[\s]+|[\s]+$"
# A plain signed decimal: digits with an optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer key, optionally written with a zero fraction such as ``3409.0``.
KEY_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with a missing value turned into the empty string."""
    return F.coalesce(strip_ws(c), F.lit(""))


def to_number(c: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def decimal_comma(c: Column | str) -> Column:
    """Number written with a decimal comma: every ``,`` becomes ``.``, then :func:`to_number`."""
    return to_number(F.translate(_col(c), ",", "."))


def to_key(c: Column | str) -> Column:
    """Integer key: trimmed integer text, a zero fraction allowed, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(KEY_PATTERN), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))
