"""Helpers for naming and selecting columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name taken from data so that it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_names(
    names: Iterable[str], separator: str = ".", key: Callable[[str], str] = str
) -> list[str]:
    """Add a numeric suffix to each name whose ``key`` is already in use: a, a.1, a.2."""
    names_by_key: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 0
        while key(candidate) in names_by_key:
            suffix += 1
            candidate = f"{name}{separator}{suffix}"
        names_by_key[key(candidate)] = candidate
    return list(names_by_key.values())


def get_columns_by_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of the columns that have one of the given data types."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]
