"""URL classification and the local names given to downloaded resources.

URLs are split with regular expressions rather than ``parse_url``, which fails on the
spaces that portal file names carry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"
_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
# Runs of anything but Unicode letters, digits, '_', '-' and '.' become '_' in file names.
_UNSAFE_RUN = r"[^\p{L}\p{N}_.-]+"
MAX_NAME_LENGTH = 200
DEFAULT_RESOURCE_NAME = "recurso"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def resource_format(c: Column | str) -> Column:
    """'CSV' or 'ZIP' when the lower-cased URL ends in, or holds before a query, that
    extension; otherwise 'UNKNOWN'."""
    u = F.lower(_col(c))
    return (F.when(u.endswith(".csv") | u.contains(".csv?"), F.lit("CSV"))
            .when(u.endswith(".zip") | u.contains(".zip?"), F.lit("ZIP"))
            .otherwise(F.lit("UNKNOWN")))


def url_host(c: Column | str) -> Column:
    """Host of an absolute URL, port included (empty when the URL has no scheme)."""
    return F.regexp_extract(_col(c), _SCHEME_HOST, 1)


def url_path(c: Column | str) -> Column:
    """Path of an absolute URL, without query and fragment."""
    return F.regexp_extract(_col(c), _PATH, 1)


def url_folder(c: Column | str) -> Column:
    """The folders of the URL path: everything before its last '/'."""
    return F.regexp_extract(url_path(c), r"^(.*)/[^/]*$", 1)


def sanitize_name(c: Column | str) -> Column:
    """Trim, replace unsafe runs with '_' and cut to 200 characters."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.substring(F.regexp_replace(trimmed, _UNSAFE_RUN, "_"), 1, MAX_NAME_LENGTH)


def base_name_to_file_name(name: Column, fmt: Column) -> Column:
    """Sanitised name, with '.csv' added to a CSV resource whose name lacks it."""
    safe = sanitize_name(name)
    return F.when((fmt == "CSV") & ~F.lower(safe).endswith(".csv"), F.concat(safe, F.lit(".csv"))).otherwise(safe)


def file_name_for_url(c: Column | str, fmt: Column | None = None) -> Column:
    """Local file name of a resource URL: last path segment, or 'recurso' when empty."""
    segment = F.regexp_extract(url_path(c), r"([^/]*)$", 1)
    segment = F.when(F.regexp_replace(segment, r"\s", "") == "", F.lit(DEFAULT_RESOURCE_NAME)).otherwise(segment)
    return base_name_to_file_name(segment, resource_format(c) if fmt is None else fmt)


def parquet_name_for(file_name: Column | str) -> Column:
    """Parquet dataset name: every '.csv' or '.CSV' removed, sanitised, plus '.parquet'."""
    stripped = F.regexp_replace(_col(file_name), r"\.csv|\.CSV", "")
    return F.concat(sanitize_name(stripped), F.lit(".parquet"))
