"""End-to-end jobs. Each job function takes a session and the folder holding the landed
tables and returns a DataFrame; jobs that write tables return the stored table."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what a job returns, over the landed tables registered as views."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
