"""Column expressions used across the jobs; all are built-in Spark functions."""

from sensorlake.functions.text import clean_text, decimal_comma, to_key, to_number
from sensorlake.functions.times import minute_bucket, parse_history_time, to_utc_timestamp
from sensorlake.functions.urls import (
    file_name_for_url,
    parquet_name_for,
    resource_format,
    sanitize_name,
    url_folder,
    url_host,
    url_path,
)

__all__ = [
    "clean_text", "decimal_comma", "to_key", "to_number",
    "minute_bucket", "parse_history_time", "to_utc_timestamp",
    "file_name_for_url", "parquet_name_for", "resource_format", "sanitize_name",
    "url_folder", "url_host", "url_path",
]
