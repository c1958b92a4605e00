"""Helpers to compare a job's result with DuckDB's, and its schema with the documented one."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.rough_tables import TABLE_SPECS


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each bronze table in ``input_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SPECS:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        repr(value is None) + str(value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-11)
    return found == expected and isinstance(found, float) == isinstance(expected, float)


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal in any order; only doubles get a tolerance, for summation order."""
    found, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (found, expected)
    )
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the columns and rows match those of ``sql`` run on the tables in ``input_dir``."""
    cursor = connect_duckdb(input_dir).execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(result_df.collect(), cursor.fetchall())


def documented_columns(job: str) -> list[tuple[str, str]]:
    """Return the column names and types that ``docs/results.md`` lists for a job."""
    text = (Path(__file__).parents[1] / "docs" / "results.md").read_text(
        encoding="utf-8"
    )
    schema_text = re.search(rf"^- `{job}`: (.*(\n  .*)*)", text, re.MULTILINE)[1]
    type_aliases = {"": "string", "money": "decimal(38,2)", "units": "decimal(38,4)"}
    columns = re.findall(r"(\w+)(?: \*(.+?)\*)?", schema_text)
    return [(name, type_aliases.get(dtype, dtype)) for name, dtype in columns]
