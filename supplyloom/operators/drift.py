"""Schema drift: detect undeclared source fields, infer their types and promote them to columns.

Undeclared fields are loaded as one JSON object per row. The first pass parses it as a variant and
counts values by path and kind; only these counts are collected to the driver. The second pass is a
projection, so the rows themselves are never shuffled.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_sum,
    unix_date,
    when,
)

from supplyloom.functions.columns import deduplicate_names, quoted
from supplyloom.functions.dates import ISO_DATE_PATTERN

JSON_COLUMN = "other_fields"
# Without a limit, objects keyed by ID would produce one column per ID.
MAX_FIELDS = 1000

_MAX_DECIMAL_PRECISION = 38
_VARIANT_MAP_TYPE = "map<string,variant>"
_PARSED_COLUMN = "_members"
_VALUE_KINDS = ("date", "number", "text", "object")
_REPORT_SCHEMA = """struct<field_name string, kind string, promoted bigint, conflicts bigint,
    first_year int, last_year int, control_total decimal(38,4)>"""


class InferredField(NamedTuple):
    """An inferred field with its source JSON paths and target column."""

    name: str
    paths: list[tuple[str, ...]]
    kind: str
    column: str
    column_type: str
    values: int
    first_year: int | None
    last_year: int | None
    mixed_kinds: bool = True


class _Value(NamedTuple):
    """Intermediate columns describing one JSON value. ``text`` is null for non-string values."""

    variant: Column
    spark_type: Column
    text: Column
    kind: Column

    @classmethod
    def named(cls, prefix: str) -> "_Value":
        return cls(*(col(f"{prefix}_{suffix}") for suffix in cls._fields))


def infer_fields(
    df: DataFrame, year: Column, max_fields: int = MAX_FIELDS
) -> list[InferredField]:
    """Infer the fields that have at least one non-null value, sorted by name.

    Each field takes its most frequent kind, with ties broken alphabetically. A JSON number is a
    'number', a valid YYYY-MM-DD string is a 'date', and any other string, boolean or array is
    'text'. Raises ``ValueError`` if there are more than ``max_fields`` fields.
    """
    for depth_exponent in count(1):
        path_stats = _count_values(df, year, 2**depth_exponent, max_fields)
        if all(row.kind != "object" for row in path_stats):
            break
    stats_by_name = defaultdict(list)
    for row in path_stats:
        stats_by_name["_".join(row.path)].append(row)
    names = sorted(stats_by_name)
    columns = deduplicate_names([*df.columns, *names], "_", str.lower)[
        len(df.columns) :
    ]
    return [
        _build_field(name, column, stats_by_name[name])
        for name, column in zip(names, columns)
    ]


def promote_fields(df: DataFrame, fields: Sequence[InferredField]) -> DataFrame:
    """Add one typed column per field, with null for values of a different kind.

    Numeric columns are decimals with the largest scale found among their values. If the values do
    not fit a decimal, the column is a double; the exact digits remain in ``other_fields``. Column
    names that collide, ignoring case, get a numeric suffix.
    """
    decoded_df, values_by_path = _extract_field_values(df, fields)

    def cast_value(value: _Value, field: InferredField) -> Column:
        if field.kind == "number":
            return value.variant.cast(field.column_type)
        return coalesce(value.text, value.variant.cast("string")).cast(
            field.column_type
        )

    def build_column(field: InferredField) -> Column:
        candidates = (values_by_path[path] for path in field.paths)
        typed_values = (
            when(value.kind == field.kind, cast_value(value, field))
            for value in candidates
        )
        return coalesce(*typed_values).alias(field.column)

    return decoded_df.select(*map(quoted, df.columns), *map(build_column, fields))


def find_type_conflicts(
    df: DataFrame, key_columns: Sequence[str], fields: Sequence[InferredField]
) -> DataFrame:
    """Return each ``value`` that ``promote_fields`` skips, with row key, ``field_name`` and ``kind``.

    If a row has the same field under two paths, the second value counts as a conflict. Text that is
    not a JSON object, or that has duplicate keys, is reported in full with kind 'unreadable' and a
    null field name.
    """

    def build_conflict(
        is_conflict: Column, field_name: str | None, kind: Column, value: Column
    ) -> Column:
        label_columns = lit(field_name).cast("string").alias("field_name"), kind.alias(
            "kind"
        )
        return when(
            is_conflict, struct(*label_columns, value.cast("string").alias("value"))
        )

    is_malformed = isnotnull(JSON_COLUMN) & isnull(_PARSED_COLUMN)
    conflicts = [
        build_conflict(is_malformed, None, lit("unreadable"), col(JSON_COLUMN))
    ]
    ambiguous_fields = [
        field for field in fields if field.mixed_kinds or len(field.paths) > 1
    ]
    decoded_df, values_by_path = _extract_field_values(df, ambiguous_fields)
    for field in ambiguous_fields:
        already_matched = lit(False)
        for value in map(values_by_path.get, field.paths):
            is_conflict = (value.kind != field.kind) | (
                already_matched & value.kind.isNotNull()
            )
            conflicts.append(
                build_conflict(is_conflict, field.name, value.kind, value.variant)
            )
            already_matched |= value.kind == field.kind
    exploded_df = decoded_df.select(
        *map(quoted, key_columns), explode(array(*conflicts)).alias("_entry")
    )
    return exploded_df.filter(isnotnull("_entry")).select(
        *map(quoted, key_columns), "_entry.*"
    )


def report(promoted_df: DataFrame, fields: Sequence[InferredField]) -> DataFrame:
    """Return each field's promoted and conflicting value counts, year range and control total."""

    def build_field_summary(field: InferredField) -> Column:
        value = col(quoted(field.column))
        numeric_value = {"text": length, "date": unix_date}.get(
            field.kind, lambda x: x
        )(value)
        control_total = when(F.count(value) > 0, try_sum(numeric_value)).otherwise(0)
        year_range = lit(field.first_year), lit(field.last_year)
        counts = F.count(value), field.values - F.count(value)
        summary = struct(
            lit(field.name), lit(field.kind), *counts, *year_range, control_total
        )
        return summary.try_cast(_REPORT_SCHEMA)

    summaries = (
        array(*map(build_field_summary, fields))
        .cast(f"array<{_REPORT_SCHEMA}>")
        .alias("fields")
    )
    return promoted_df.agg(F.count("*"), summaries).select(inline("fields"))


def _parse_json_column(df: DataFrame) -> DataFrame:
    return df.withColumn(
        _PARSED_COLUMN, try_parse_json(JSON_COLUMN).try_cast(_VARIANT_MAP_TYPE)
    )


def _get_value_at_path(path: Sequence[str]) -> Column:
    """Look up a nested value one key at a time, since JSON path syntax cannot express every key."""
    value = col(_PARSED_COLUMN)[path[0]]
    for key in path[1:]:
        value = value.try_cast(_VARIANT_MAP_TYPE)[key]
    return value


def _extract_field_values(
    df: DataFrame, fields: Sequence[InferredField]
) -> tuple[DataFrame, dict[tuple[str, ...], _Value]]:
    """Return ``df`` with intermediate columns for every field path, and those columns by path."""
    paths = (path for field in fields for path in field.paths)
    prefixes = {path: f"_value{index}" for index, path in enumerate(paths)}
    decoded_df = _decode_variants(
        _parse_json_column(df),
        {prefix: _get_value_at_path(path) for path, prefix in prefixes.items()},
    )
    return decoded_df, {path: _Value.named(prefix) for path, prefix in prefixes.items()}


def _decode_variants(df: DataFrame, variants: Mapping[str, Column]) -> DataFrame:
    """Add the ``_Value`` columns for each variant, using its key as the column name prefix.

    Each step is a separate projection. In a single expression, Spark would repeat the expensive
    variant decoding in every branch that references it.
    """
    steps = {
        "spark_type": lambda value: schema_of_variant(value.variant),
        "text": lambda value: when(
            value.spark_type == "STRING", value.variant.cast("string")
        ),
        "kind": _infer_kind,
    }
    df = df.withColumns(
        {f"{prefix}_variant": variant for prefix, variant in variants.items()}
    )
    for suffix, step in steps.items():
        df = df.withColumns(
            {f"{prefix}_{suffix}": step(_Value.named(prefix)) for prefix in variants}
        )
    return df


def _infer_kind(value: _Value) -> Column:
    spark_type, text = value.spark_type, value.text
    is_date = text.rlike(rf"\A{ISO_DATE_PATTERN}\z") & text.try_cast("date").isNotNull()
    return (
        when(spark_type == "STRING", when(is_date, "date").otherwise("text"))
        .when(
            spark_type.startswith("DECIMAL") | spark_type.isin("BIGINT", "DOUBLE"),
            "number",
        )
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type != "VOID", "text")
    )


def _count_values(
    df: DataFrame, year: Column, max_depth: int, max_fields: int
) -> list[Row]:
    """Collect value counts, year ranges and digit counts per path and kind, up to ``max_depth``."""
    # A plain explode would add a filter for empty objects, which parses each row two more times.
    flattened_df = _parse_json_column(df).select(
        year.cast("int").alias("year"), explode_outer(_PARSED_COLUMN)
    )
    flattened_df = flattened_df.selectExpr("year", "array(key) AS path", "value")
    for _ in range(max_depth - 1):
        members_df = flattened_df.withColumn(
            "members", col("value").try_cast(_VARIANT_MAP_TYPE)
        )
        flattened_df = members_df.selectExpr(
            "*", "explode_outer(members) AS (key, member)"
        ).selectExpr(
            "year",
            "if(key IS NULL, path, array_append(path, key)) AS path",
            "if(members IS NULL, value, member) AS value",
        )
    non_null_df = flattened_df.filter(
        "value IS NOT NULL AND NOT is_variant_null(value)"
    )
    value = _Value.named("value")
    decoded_df = _decode_variants(non_null_df, {"value": col("value")}).withColumn(
        "kind", value.kind
    )
    decoded_df = decoded_df.withColumn(
        "number", when(value.kind == "number", to_json(value.variant))
    )
    mantissa = substring_index("number", "E", 1)
    integer_part = substring_index(mantissa, ".", 1)
    mantissa_scale = greatest(length(mantissa) - length(integer_part) - 1, lit(0))
    # Cast the exponent only when present: a failing try_cast costs one exception per value.
    parsed_exponent = substring_index("number", "E", -1).cast("int")
    exponent = when(col("number").contains("E"), parsed_exponent).otherwise(0)
    # A number that overflows a double is serialized as Infinity, which has no digits to count.
    integer_digits = when(
        col("number").contains("Infinity"), _MAX_DECIMAL_PRECISION + 1
    ).otherwise(length(replace(integer_part, lit("-"))) + exponent)
    stats_df = decoded_df.groupBy("path", "kind").agg(
        F.count("*").alias("values"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max(integer_digits).alias("whole"),
        F.max(mantissa_scale - exponent).alias("places"),
    )
    path_stats = stats_df.limit(len(_VALUE_KINDS) * max_fields + 1).collect()
    if len({tuple(row.path) for row in path_stats}) > max_fields:
        raise ValueError(f"{JSON_COLUMN} holds more than {max_fields} different fields")
    return path_stats


def _build_field(name: str, column: str, path_stats: Sequence[Row]) -> InferredField:
    kind_counts = sum(
        (Counter({row.kind: row.values}) for row in path_stats), Counter()
    )
    kind = min(kind_counts, key=lambda kind: (-kind_counts[kind], kind))
    column_type = {"date": "date", "text": "string"}.get(kind) or _infer_numeric_type(
        path_stats
    )
    paths = sorted({tuple(row.path) for row in path_stats})
    years = {year for row in path_stats for year in (row.first_year, row.last_year)} - {
        None
    }
    year_range = min(years, default=None), max(years, default=None)
    return InferredField(
        name,
        paths,
        kind,
        column,
        column_type,
        kind_counts.total(),
        *year_range,
        len(kind_counts) > 1,
    )


def _infer_numeric_type(path_stats: Sequence[Row]) -> str:
    integer_digits, scale = (
        max(0, *(row[stat] or 0 for row in path_stats)) for stat in ("whole", "places")
    )
    return (
        f"decimal({_MAX_DECIMAL_PRECISION},{scale})"
        if integer_digits + scale <= _MAX_DECIMAL_PRECISION
        else "double"
    )
