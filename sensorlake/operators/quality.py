"""Data-quality rules for the feed, as one aggregation per report.

A rule counts failing rows; a report has one row per (group, rule) with the rows checked,
the failures and a pass flag. All rules of a report are evaluated in a single ``groupBy``
pass and unpivoted afterwards, so adding a rule never adds a scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"
ROW_COUNT = "expect_table_row_count_to_be_between"

SNAPSHOT_MIN_ROWS = 1
SNAPSHOT_MAX_ROWS = 50_000


@dataclass(frozen=True)
class Rule:
    """A named check on one column; ``failing`` marks rows that break it."""
    rule: str
    column: str
    failing: Column | None = None      # per-row failure (NULL-safe boolean)
    row_bounds: tuple[int, int] | None = None  # for a row-count rule


def not_null(column: str) -> Rule:
    return Rule(NOT_NULL, column, F.col(column).isNull())


def between(column: str, lo: float, hi: float) -> Rule:
    """Values outside lo..hi (inclusive) fail; NULL passes."""
    c = F.col(column)
    return Rule(BETWEEN, column, c.isNotNull() & ~c.between(lo, hi))


def row_count(lo: int = SNAPSHOT_MIN_ROWS, hi: int = SNAPSHOT_MAX_ROWS) -> Rule:
    return Rule(ROW_COUNT, "", None, (lo, hi))


def snapshot_rules() -> list[Rule]:
    """The feed's four expectations, in report order."""
    return [not_null("fecha_hora"), between("ocupacion", 0, 100), between("nivelServicio", 0, 3), row_count()]


def validation_report(df: DataFrame, rules: list[Rule], group_cols: list[str],
                      counted: Column | None = None) -> DataFrame:
    """One row per group and rule: ``rule, column, n_rows, n_failed, success``.

    ``counted`` marks the rows that are readings (default: all rows); groups whose rows are
    all placeholders still get a report with ``n_rows`` 0.
    """
    is_row = F.lit(True) if counted is None else counted
    aggs = [F.count_if(is_row).alias("__n")]
    for i, r in enumerate(rules):
        if r.failing is not None:
            aggs.append(F.count_if(is_row & F.coalesce(r.failing, F.lit(False))).alias(f"__f{i}"))
    per_group = df.groupBy(*group_cols).agg(*aggs)
    entries = []
    for i, r in enumerate(rules):
        if r.failing is not None:
            failed = F.col(f"__f{i}")
        else:
            lo, hi = r.row_bounds
            failed = F.when(F.col("__n").between(lo, hi), F.lit(0)).otherwise(F.lit(1)).cast("bigint")
        entries.append(F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column"),
                                failed.cast("bigint").alias("n_failed")))
    exploded = per_group.select(*group_cols, F.col("__n").alias("n_rows"), F.inline(F.array(*entries)))
    return exploded.select(*group_cols, "rule", "column", "n_rows", "n_failed",
                           (F.col("n_failed") == 0).alias("success"))


def failed_rule_names(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose check is true, in the given order."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def quarantine_checks() -> list[tuple[str, Column]]:
    oc, ns = F.col("ocupacion"), F.col("nivelServicio")
    return [
        ("fecha_hora_null", F.col("fecha_hora").isNull()),
        ("ocupacion_range", oc.isNotNull() & ~oc.between(0, 100)),
        ("nivelServicio_range", ns.isNotNull() & ~ns.between(0, 3)),
    ]


def snapshot_verdicts(parsed: DataFrame) -> DataFrame:
    """Per landed file, its readings, the rules it fails and whether it may be published.

    ``parsed`` keeps placeholder rows (NULL ``pm_pos``) for malformed or empty files.
    """
    is_row = F.col("pm_pos").isNotNull()
    checks = quarantine_checks()
    counts = parsed.groupBy("snapshot_path").agg(
        F.count_if(is_row).alias("n_readings"), *[F.count_if(is_row & broken).alias(name) for name, broken in checks])
    failed = failed_rule_names([(name, F.col(name) > 0) for name, _ in checks]
                               + [("row_count", ~F.col("n_readings").between(SNAPSHOT_MIN_ROWS, SNAPSHOT_MAX_ROWS))])
    return counts.select("snapshot_path", "n_readings", failed.alias("failed_rules"),
                         (F.size(failed) == 0).alias("published"))


def split_quarantine(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): quarantined rows carry ``failed_rules``; together they equal the input."""
    flagged = readings.withColumn("failed_rules", failed_rule_names(quarantine_checks()))
    clean = flagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    bad = flagged.where(F.size("failed_rules") > 0)
    return clean, bad
