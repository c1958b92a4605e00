"""Shared result format for data quality checks: a summary and the violating rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from supplyloom.functions.amounts import safe_divide, sum_where
from supplyloom.operators.joins import labels, merge_totals_by_key, stack
from supplyloom.runtime import checkpoint


class AuditResult(NamedTuple):
    """``summary`` counts checked, failed and uncheckable rows; ``violations`` lists failures."""

    summary: DataFrame
    violations: DataFrame


def run_audit(df: DataFrame, failed: Column, by: Sequence[str] = ()) -> AuditResult:
    """Validate distinct rows in one pass; ``failed`` is null for a row that cannot be checked.

    Passing rows are reduced to a count before the shuffle, so only violations are kept in full.
    """
    details = struct(*(name for name in df.columns if name not in by))
    counts = checkpoint(
        df.groupBy(
            *by, failed.alias("verdict"), when(failed, details).alias("unit")
        ).count()
    )
    summary = counts.groupBy(*by).agg(
        sum_where("count", "verdict IS NOT NULL").alias("checked"),
        sum_where("count", "verdict").alias("failed"),
        sum_where("count", "verdict IS NULL").alias("uncheckable"),
    )
    return AuditResult(
        add_pass_rate(summary), counts.filter("verdict").select(*by, "unit.*")
    )


def add_pass_rate(summary: DataFrame, failed: str = "failed") -> DataFrame:
    """Add ``pass_rate`` (null if nothing was checked) and ``passed`` to an audit summary."""
    passed_count = col("checked") - col(failed)
    return summary.withColumns(
        {"pass_rate": safe_divide(passed_count, "checked"), "passed": col(failed) == 0}
    )


def summarize_checks(counts: DataFrame, check_names: Sequence[str]) -> DataFrame:
    """Sum ``checked`` and ``failed`` per ``check_name``, with an 'overall' total row."""
    with_overall = counts.selectExpr(
        "explode(array(check_name, 'overall')) AS check_name", "checked", "failed"
    )
    expected_checks = labels(
        counts.sparkSession, "check_name", [*check_names, "overall"]
    )
    return add_pass_rate(
        merge_totals_by_key(["check_name"], with_overall, expected_checks)
    )


def compute_overall_status(summary: DataFrame) -> DataFrame:
    """Return one row whose ``passed`` is true only if every check in ``summary`` passed."""
    failed_checks = count_if(~col("passed"))
    return summary.agg(
        count("*").alias("checks"),
        failed_checks.alias("failed_checks"),
        (failed_checks == 0).alias("passed"),
    )


def count_outcomes(**dfs_by_unit: DataFrame) -> DataFrame:
    """Count rows per ``unit`` and ``outcome``, using each keyword name as the ``unit``."""
    outcomes = [
        df.select(lit(unit).alias("unit"), "outcome")
        for unit, df in dfs_by_unit.items()
    ]
    return stack(outcomes).groupBy("unit", "outcome").count()
