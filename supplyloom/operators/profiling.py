"""Generic table profiling and aggregations for dashboard statistics and charts."""

from collections.abc import Callable, Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    get,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from supplyloom.functions.amounts import money, safe_divide, total, sum_where
from supplyloom.functions.columns import get_columns_by_type, quoted
from supplyloom.functions.dates import (
    ISO_DATE_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    parse_timestamp,
    year_month,
)
from supplyloom.functions.ids import empty_to_null
from supplyloom.operators import ordering
from supplyloom.operators.joins import labels, lookup_join, merge_totals_by_key
from supplyloom.runtime import measured

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
AGGREGATES = ("count", "sum", "mean", "min", "max")
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

# Date columns are detected by name, using the Japanese words for "date" and "date and time".
DATE_COLUMN_KEYWORDS = ("日付", "日時")

# Patterns for type inference. Values with a leading zero are treated as codes, not numbers.
_INTEGER_PATTERN = r"-?(0|[1-9]\d{0,17})"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(\.\d{1,18})?"
# Numeric pattern for profiling, which can be less strict because it does not change column types.
_PLAIN_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

# Approximate quantiles have a relative rank error of about 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _require_column(rows: DataFrame, name: str, *data_types: type[DataType]) -> Column:
    valid_columns = get_columns_by_type(rows, *(data_types or [DataType]))
    if name not in valid_columns:
        raise ValueError(
            f"{name!r} is no suitable column; choose from {', '.join(valid_columns)}"
        )
    return col(quoted(name))


def _unpivot_columns(
    rows: DataFrame, columns: Sequence[str], sql_type: str
) -> DataFrame:
    """Unpivot to one row per non-null value; ``column_no`` is faster to group by than a name."""
    if not columns:
        raise ValueError("the table has no column of the wanted type")
    values_sql = ", ".join(f"{sql_type}({quoted(name)})" for name in columns)
    unpivoted = rows.selectExpr(
        f"posexplode(array({values_sql})) AS (column_no, column_value)"
    )
    return unpivoted.filter("column_value IS NOT NULL")


def _count_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    grouped = _unpivot_columns(rows, columns, "string").groupBy(
        "column_no", "column_value"
    )
    return grouped.agg(count("*").alias("frequency"))


def _restore_column_names(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``column_no`` index from ``_unpivot_columns`` with ``column_name``."""
    name = get(lit(list(columns)), "column_no")
    return rows.withColumn("column_no", name).withColumnRenamed(
        "column_no", "column_name"
    )


def summarize_column(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with the count, sum, mean, min and max of a numeric column."""
    return rows.agg(
        count(column).alias("value_count"),
        total(column).alias("total"),
        safe_divide(F.sum(column), count(column)).alias("mean"),
        F.min(column).alias("minimum"),
        F.max(column).alias("maximum"),
    )


def _aggregate_per_column(
    rows: DataFrame, columns: Sequence[str], build_agg_sql: Callable[[str], str]
) -> DataFrame:
    """Return one row per column with the SQL aggregates generated by ``build_agg_sql``."""
    entries = [
        struct(
            lit(name).alias("column_name"),
            expr(f"struct({build_agg_sql(quoted(name))}) f"),
        )
        for name in columns
    ]
    wide = rows.agg(count("*").alias("row_count"), array(*entries).alias("entries"))
    return wide.select(inline("entries"), "row_count").select(
        "column_name", "row_count", "f.*"
    )


def empty_fields(rows: DataFrame) -> DataFrame:
    """Return the null count, blank count and fill rate of each string column."""

    def build_agg_sql(name: str) -> str:
        return f"count_if({name} IS NULL) AS null_rows, count_if(trim({name}) = '') AS blank_rows"

    counts = _aggregate_per_column(
        rows, get_columns_by_type(rows, StringType), build_agg_sql
    )
    filled_count = expr("row_count - null_rows - blank_rows")
    return counts.withColumn("filled_share", safe_divide(filled_count, "row_count"))


def compute_date_ranges(rows: DataFrame) -> DataFrame:
    """Return the non-null count and min and max date of each date or timestamp column."""

    def build_agg_sql(name: str) -> str:
        return f"count({name}) dated_rows, date(min({name})) first_day, date(max({name})) last_day"

    return _aggregate_per_column(
        rows, get_columns_by_type(rows, *TIME_TYPES), build_agg_sql
    )


def compute_control_totals(rows: DataFrame) -> DataFrame:
    """Return each column's null count and total string length or sum, to detect lossy loads."""
    data_types = {quoted(column.name): column.dataType for column in rows.schema}

    def build_agg_sql(name: str) -> str:
        is_text, is_number = (
            isinstance(data_types[name], dtype) for dtype in (StringType, NumericType)
        )
        length_sql = f"coalesce(sum(length({name})), 0)" if is_text else "NULL"
        sum_sql = f"coalesce(sum({name}), 0)" if is_number else "NULL"
        return f"""count_if({name} IS NULL) AS null_count, bigint({length_sql}) AS text_length,
            CAST({sum_sql} AS decimal(38,4)) AS number_sum"""

    return _aggregate_per_column(rows, rows.columns, build_agg_sql)


def compute_export_totals(rows: DataFrame) -> DataFrame:
    """Return each column's position, null count and sum of lengths, numbers or epoch days."""
    control_exprs = {
        quoted(column.name): _build_control_value_sql(column) for column in rows.schema
    }

    def build_agg_sql(name: str) -> str:
        return f"""count_if({name} IS NULL) AS empty_count,
            CAST(coalesce(sum({control_exprs[name]}), 0) AS decimal(38,4)) AS control_total"""

    position = array_position(lit(rows.columns), col("column_name")).cast("int")
    totals = _aggregate_per_column(rows, rows.columns, build_agg_sql)
    return totals.select(
        "column_name", position.alias("column_position"), *totals.columns[1:]
    )


def _build_control_value_sql(field: StructField) -> str:
    """Build SQL for the value a control total sums: string length, epoch day or the number."""
    name = quoted(field.name)
    data_type = field.dataType
    numeric_sql = (
        f"unix_date(date({name}))" if isinstance(data_type, TIME_TYPES) else name
    )
    return f"length({name})" if isinstance(data_type, StringType) else numeric_sql


def compute_column_checksums(rows: DataFrame) -> DataFrame:
    """Return each column's null count, distinct count and sum of lengths, numbers or epoch days."""

    def build_stack_args(index: int, field: StructField) -> str:
        control_sql = f"CAST({_build_control_value_sql(field)} AS decimal(28,4))"
        return f"{index}, string({quoted(field.name)}), {control_sql}"

    column_count = len(rows.columns)
    cells = ", ".join(starmap(build_stack_args, enumerate(rows.schema)))
    cells = rows.selectExpr(
        f"stack({column_count}, {cells}) AS (column_no, column_value, size)"
    )
    value_totals = _restore_column_names(
        cells.groupBy(*cells.columns).count(), rows.columns
    ).selectExpr(
        "column_name",
        "count AS row_count",
        "if(column_value IS NULL, count, 0) AS null_count",
        "bigint(column_value IS NOT NULL) AS distinct_count",
        "size * count AS control_total",
    )
    all_columns = labels(rows.sparkSession, "column_name", rows.columns)
    return merge_totals_by_key(["column_name"], value_totals, all_columns)


def infer_narrowest_types(rows: DataFrame) -> DataFrame:
    """Return the ``inferred_type`` that losslessly represents all values of each string column."""

    def build_agg_sql(name: str) -> str:
        def all_castable_to(sql_type: str, pattern: str) -> str:
            cast_sql = rf"if({name} RLIKE r'\A{pattern}\z', try_cast({name} AS {sql_type}), NULL)"
            return f"count({cast_sql}) = count({name})"

        scale_sql = f"max(length(split_part({name}, '.', 2)))"
        return f"""count({name}) AS filled_rows, CASE
            WHEN count({name}) = 0 THEN 'string'
            WHEN {all_castable_to("bigint", _INTEGER_PATTERN)} THEN 'bigint'
            WHEN {all_castable_to("decimal(38,18)", _NUMBER_PATTERN)} THEN concat('decimal(38,', {scale_sql}, ')')
            WHEN {all_castable_to("date", ISO_DATE_PATTERN)} THEN 'date'
            WHEN {all_castable_to("timestamp_ntz", ISO_TIMESTAMP_PATTERN)} THEN 'timestamp_ntz'
            ELSE 'string' END AS inferred_type"""

    return _aggregate_per_column(
        rows, get_columns_by_type(rows, StringType), build_agg_sql
    )


def compute_exact_statistics(
    rows: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and interpolated quantiles per group.

    Neither column may contain nulls. Spark's ``percentile`` collects a group's values in one
    buffer. To support groups of any size, this counts distinct values and derives their sorted
    positions from a distributed running total.
    """
    histogram = rows.groupBy(group_col, value_col).agg(count("*").alias("copies"))
    return compute_histogram_statistics(histogram, group_col, value_col, quantiles)


def compute_histogram_statistics(
    histogram: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Like ``compute_exact_statistics``, for values with their frequency in ``copies``."""
    cumulative = ordering.add_running_total(
        histogram, "up_to", "copies", [value_col], within=[group_col]
    )
    frequency = col("copies")
    value_count = col("value_count")
    mean = when(F.min(value_col) == F.max(value_col), F.min(value_col))
    mean = mean.otherwise(F.sum(frequency * col(value_col)) / F.sum(frequency))
    group_stats = cumulative.groupBy(group_col).agg(
        F.sum(frequency).alias("value_count"), mean.alias("mean")
    )
    sum_of_squares = F.sum(frequency * (col(value_col) - col("mean")) ** 2)

    def value_at(position: Column) -> Column:
        return F.min(when(col("up_to") > position, col(value_col)))

    def quantile(probability: float) -> Column:
        position = (value_count - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return (
        cumulative.join(measured(group_stats), group_col)
        .groupBy(group_col, "value_count", "mean")
        .agg(
            sqrt(try_divide(sum_of_squares, value_count - 1)).alias("std"),
            F.min(value_col).alias("minimum"),
            *(
                quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            F.max(value_col).alias("maximum"),
        )
    )


def compute_approximate_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact count, min and max of non-null values, and quantiles from a mergeable sketch."""
    percentiles = percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        rows.filter(col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("value_count"),
            F.min(value_col).alias("minimum"),
            F.max(value_col).alias("maximum"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def describe_numeric(rows: DataFrame) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    columns = get_columns_by_type(rows, NumericType)
    unpivoted = _unpivot_columns(rows, columns, "double")
    stats = _restore_column_names(
        compute_exact_statistics(unpivoted, "column_no", "column_value", QUARTILES),
        columns,
    )
    all_columns = labels(rows.sparkSession, "column_name", columns)
    return all_columns.join(stats, "column_name", "left").fillna(0, "value_count")


def compute_value_frequencies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value in each of the given columns."""
    return _restore_column_names(_count_values(rows, columns), columns)


def value_counts(rows: DataFrame) -> DataFrame:
    """Return value frequencies for each string column, ranked descending; ties share a rank.

    Ranks are computed over a column's distinct frequencies to avoid sorting its values. A column
    with n rows has at most sqrt(2n) distinct frequencies.
    """
    columns = get_columns_by_type(rows, StringType)
    counts = _count_values(rows, columns)
    keys = ["column_no", "frequency"]
    tie_count = col("count")
    rank_window = Window.partitionBy("column_no").orderBy(desc("frequency"))
    rank = F.sum(tie_count).over(rank_window) - tie_count + 1
    ranks = counts.groupBy(*keys).count().select(*keys, rank.alias("frequency_rank"))
    return _restore_column_names(lookup_join(counts, ranks, keys), columns)


def profile_text_columns(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one profile row per string column, given the ``frequency`` of each ``column_value``.

    ``keys`` identify each column, so any number of tables can be profiled in a fixed set of steps.
    A column's ``kind`` is 'empty', 'number' if all its values are plain numbers, or 'text'.
    """
    value = col("column_value")
    frequency = col("frequency")
    is_number = value.rlike(rf"\A{_PLAIN_NUMBER_PATTERN}\z")
    kind = when(count(value) == 0, "empty").when(bool_and(is_number), "number")
    most_frequent = F.min(when(value.isNotNull(), struct(-frequency, value, frequency)))
    keyed_counts = counts.select(struct(*keys).alias("column"), value, frequency)
    profiles = measured(
        keyed_counts.groupBy("column").agg(
            kind.otherwise("text").alias("kind"),
            F.sum(frequency).alias("row_count"),
            sum_where("frequency", "column_value IS NOT NULL").alias("value_count"),
            when(kind.isNull(), count(value)).alias("distinct_count"),
            when(kind.isNull(), most_frequent).alias("top"),
        )
    )
    numeric_columns = profiles.filter("kind = 'number'").select("column")
    numeric_counts = lookup_join(
        keyed_counts.filter(is_number), numeric_columns, ["column"], "left_semi"
    )
    histogram = numeric_counts.selectExpr(
        "column", "double(column_value) AS x", "frequency AS copies"
    )
    stats = compute_histogram_statistics(histogram, "column", "x", QUARTILES).drop(
        "value_count"
    )
    return profiles.join(stats, "column", "left").selectExpr(
        *(
            "column.*",
            "kind",
            "row_count",
            "value_count",
            *stats.columns[1:],
            "distinct_count",
        ),
        "top.column_value AS top_value",
        "top.frequency AS top_count",
    )


def stacked_series(
    rows: DataFrame, x_col: str, series_cols: Sequence[str]
) -> DataFrame:
    """Return one stacked bar segment per ``x_col`` value and series, with start and end offsets."""
    x_axis = _require_column(rows, x_col)
    segments, bottom = [], lit(0)
    for name in series_cols:
        amount = total(_require_column(rows, name, NumericType))
        segments.append(
            struct(
                lit(name).alias("series"),
                money(amount).alias("amount"),
                money(bottom).alias("stack_from"),
                money(bottom + amount).alias("stack_to"),
            )
        )
        bottom += amount
    bars = rows.filter(x_axis.isNotNull()).groupBy(x_axis.cast("string").alias("x"))
    return bars.agg(array(*segments).alias("segments")).select("x", inline("segments"))


def aggregate_by_month(
    rows: DataFrame,
    category_col: str,
    value_col: str,
    time_col: str,
    aggregates: Sequence[str] = AGGREGATES,
) -> DataFrame:
    """Aggregate ``value_col`` by category and month; invalid arguments raise ``ValueError``."""
    if not aggregates or set(aggregates) - set(AGGREGATES):
        raise ValueError(
            f"cannot compute {list(aggregates)}; choose from {', '.join(AGGREGATES)}"
        )
    value = _require_column(rows, value_col, NumericType)
    timestamp = _require_column(rows, time_col, *TIME_TYPES)
    category = empty_to_null(_require_column(rows, category_col).cast("string"))
    value_type = rows.schema[value_col].dataType
    value_sum = F.sum(value)
    if isinstance(value_type, DecimalType):
        value_sum = value_sum.cast(DecimalType(38, value_type.scale))
    agg_exprs = {
        "count": count(value),
        "sum": value_sum,
        "mean": safe_divide(value_sum, count(value)),
        "min": F.min(value),
        "max": F.max(value),
    }
    grouped = rows.groupBy(
        category.alias("category"), year_month(timestamp).alias("year_month")
    )
    return grouped.agg(
        *(agg_exprs[a].alias(f"value_{a}") for a in AGGREGATES if a in aggregates)
    )


def coerce_dates(
    rows: DataFrame, keywords: Sequence[str] = DATE_COLUMN_KEYWORDS
) -> DataFrame:
    """Parse string columns whose name contains a keyword as timestamps, or null if invalid."""
    date_columns = [
        name
        for name in get_columns_by_type(rows, StringType)
        if any(kw in name for kw in keywords)
    ]
    return rows.withColumns(
        {name: parse_timestamp(quoted(name)) for name in date_columns}
    )
