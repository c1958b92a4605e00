"""Read CSV extracts whose files differ in encoding, column order and line endings.

Spark maps CSV columns by position and silently replaces undecodable bytes with replacement
characters. Files are therefore first scanned as raw lines in one cheap, splittable pass that
detects each header and encoding; files with the same layout are then parsed together. Only file
names and headers are collected to the driver, one batch of files at a time.

Spark's reader cannot split a file with multiline fields or open a file with a hidden name. Such
files are split into records by ``csv_ranges`` and then go through the same parser.
"""

import csv
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice, starmap
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    col,
    collect_set,
    contains,
    explode,
    expr,
    from_csv,
    from_json,
    inline,
    is_valid_utf8,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    struct,
    when,
)
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from supplyloom.functions.columns import deduplicate_names, quoted
from supplyloom.functions.dates import ISO_DATE_PATTERN, ISO_TIMESTAMP_PATTERN
from supplyloom.operators.joins import stack
from supplyloom.runtime import measured
from supplyloom.sources import csv_ranges, files
from supplyloom.sources.folders import CSV_OPTIONS
from supplyloom.sources.schemas import TIMESTAMP, SchemaError
from supplyloom.sources.tables import WRITE_COLUMN

# Fallback encodings, tried in this order on files that are not valid UTF-8.
LEGACY_ENCODINGS = ("cp932", "shift_jis")

# Columns that the reader appends to each file's own columns.
METADATA_COLUMNS = ("source_file", "malformed")

FILES_PER_LOAD = 10_000
MAX_HEADER_BYTES = 1 << 20
EMPTY_FILE_REASON = "the file is empty"

_RAW_BYTES_CHARSET = "ISO-8859-1"
_RECORD_OPTIONS = {
    "escape": CSV_OPTIONS["escape"],
    "columnNameOfCorruptRecord": "malformed",
}
_MAP_ROW_SCHEMA = """fields map<string,string>, position struct<block_start long, line long>,
    source_file string, malformed string"""

_HEADER_PATTERN = re.compile(r'\ufeff?((?:"[^"]*"|[^\r])*+)(\r?)(.?)', re.DOTALL)
_CSV_NAME_PATTERN = r"(?i)\.csv(\.gz)?$"
# Spark's readers skip names that start with a dot, or with an underscore unless they contain '='.
_HIDDEN_NAME_PATTERN = re.compile(r"/(\.|_[^/=]*(/|$))")


class CsvLayout(NamedTuple):
    """Format shared by files that are parsed together; ``spans_lines`` flags multiline fields."""

    encoding: str
    line_end: str
    spans_lines: bool
    columns: tuple[str, ...]


class Inspection(NamedTuple):
    """Readable files grouped by layout, and the error reason for each unreadable file."""

    layouts: dict[CsvLayout, list[str]]
    unreadable: dict[str, str]

    def require(self, columns: Sequence[str]) -> None:
        """Raise ``SchemaError`` unless every file is readable and has all the given columns."""
        errors = [f"{path}: {reason}" for path, reason in self.unreadable.items()]
        for layout, paths in self.layouts.items():
            if missing := [name for name in columns if name not in layout.columns]:
                errors.append(f"{paths[0]}: no column {', '.join(missing)}")
        if errors:
            raise SchemaError("; ".join(errors))

    def named(self, renames: Mapping[str, str]) -> "Inspection":
        """Apply ``renames`` and mark files with duplicate or reserved column names unreadable."""
        result = Inspection(defaultdict(list), dict(self.unreadable))
        for layout, paths in self.layouts.items():
            columns = tuple(renames.get(name, name) for name in layout.columns)
            if error := _find_column_name_error(columns):
                result.unreadable.update(dict.fromkeys(paths, error))
            else:
                result.layouts[layout._replace(columns=columns)] += paths
        return result

    def only(self, paths: Sequence[str]) -> "Inspection":
        """Return the inspection filtered to the readable files in ``paths``."""
        selected = {
            layout: sorted(set(paths) & set(group))
            for layout, group in self.layouts.items()
        }
        return Inspection(
            {layout: group for layout, group in selected.items() if group}, {}
        )


def find(spark: SparkSession, folder: str) -> DataFrame:
    """List CSV files recursively as ``source_file`` rows; ``passed_over`` reports skipped files."""
    if not files.exists(spark, folder):
        raise SchemaError(f"there is no folder {folder}")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(files.escape_glob(folder)).filter(
        col("path").rlike(_CSV_NAME_PATTERN)
    )
    return files_df.select(col("path").alias("source_file"))


def passed_over(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``source_file`` that ``find`` skips and its ``reason``, except hidden markers."""
    hidden_reason = "a name that starts with '_' or '.' marks an unfinished delivery"
    skipped_files = (
        (path, reason or hidden_reason)
        for path, reason in _list_files(spark, folder)
        if reason or _is_hidden(path)
    )
    return stack(report(spark, dict(batch)) for batch in chunked(skipped_files))


def inspect_folder(
    spark: SparkSession, folder: str, files_per_load: int = FILES_PER_LOAD
) -> Iterator[Inspection]:
    """Inspect a folder recursively in batches, including CSV files with hidden names."""
    if not files.exists(spark, folder):
        raise SchemaError(f"there is no folder {folder}")
    for batch in chunked(_list_files(spark, folder), files_per_load):
        inspection = inspect_files(
            spark, [path for path, reason in batch if not reason]
        )
        readable = set().union(*inspection.layouts.values())
        reasons = {
            path: reason or EMPTY_FILE_REASON
            for path, reason in batch
            if path not in readable
        }
        yield inspection._replace(unreadable=reasons | inspection.unreadable)


def chunked(items: Iterable, size: int = FILES_PER_LOAD) -> Iterator[list]:
    """Yield lists of ``size`` items; the last list is always shorter and may be empty."""
    items = iter(items)
    while True:
        yield (chunk := list(islice(items, size)))
        if len(chunk) < size:
            return


def report(spark: SparkSession, reasons: Mapping[str, str]) -> DataFrame:
    """Build a DataFrame of ``source_file`` and ``reason``.

    Large reports are materialized to keep the literal data out of downstream query plans.
    """
    reason_map = from_json(lit(json.dumps(reasons)), "map<string,string>")
    df = spark.sql("SELECT 1").select(
        explode(reason_map).alias("source_file", "reason")
    )
    return measured(df) if len(reasons) > 100 else df


def inspect_files(spark: SparkSession, paths: Sequence[str]) -> Inspection:
    """Detect each file's header and the first encoding that decodes the whole file."""
    inspection = Inspection(defaultdict(list), {})
    if not paths:
        return inspection
    first_block_line_id = when(col("block_start") == 0, col("line_id"))
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    summaries = (
        _read_raw_lines(spark, paths)
        .withColumn("line_id", monotonically_increasing_id())
        .groupBy("path")
        .agg(
            min_by("value", first_block_line_id).cast("binary").alias("header"),
            collect_set(is_valid_utf8("value")).alias("valid"),
            bool_or(quote_count % 2 == 1).alias("spans_lines"),
        )
        .collect()
    )
    encodings = _detect_legacy_encodings(
        spark, [unquote(s.path) for s in summaries if False in s.valid]
    )
    for summary in sorted(summaries):
        path = unquote(summary.path)
        encoding = encodings.get(path, "utf-8")
        if encoding is None:
            inspection.unreadable[path] = (
                f"not valid as utf-8, {', '.join(LEGACY_ENCODINGS)}"
            )
            continue
        try:
            header = _read_full_header(spark, path, summary.header).decode(encoding)
            inspection.layouts[
                _parse_layout(header, encoding, summary.spans_lines)
            ].append(path)
        except csv.Error as error:
            inspection.unreadable[path] = str(error)
    return inspection


def read_text(spark: SparkSession, inspection: Inspection) -> DataFrame:
    """Read all readable files as string columns, unioned by name; empty fields become null.

    Each row also has its ``source_file`` and, if it has too few or too many fields, the raw record
    in ``malformed``.
    """
    if not inspection.layouts:
        return spark.range(0).selectExpr("'' AS source_file", "'' AS malformed")

    def read_layout(layout: CsvLayout, paths: Sequence[str]) -> DataFrame:
        fields_df = _read_fields(spark, layout, paths).drop("block_start")
        return fields_df.toDF(*layout.columns, *METADATA_COLUMNS)

    return stack(starmap(read_layout, inspection.layouts.items()))


def read_as_maps(spark: SparkSession, inspection: Inspection) -> DataFrame:
    """Like ``read_text``, but return each row's ``fields`` as a map to support any header.

    Sorting by ``position`` restores a file's row order. Duplicate column names are numbered.
    """

    def read_layout(layout: CsvLayout, paths: Sequence[str]) -> DataFrame:
        df = _read_fields(spark, layout, paths)
        values = array(*df.columns[: len(layout.columns)])
        fields = map_from_arrays(lit(deduplicate_names(layout.columns)), values)
        position = struct("block_start", monotonically_increasing_id().alias("line"))
        return df.select(
            fields.alias("fields"), position.alias("position"), *METADATA_COLUMNS
        )

    empty_df = spark.read.schema(_MAP_ROW_SCHEMA).parquet()
    return stack([empty_df, *starmap(read_layout, inspection.layouts.items())])


def headers(spark: SparkSession, inspection: Inspection) -> DataFrame:
    """List each ``source_file`` and ``column_name`` of ``read_as_maps``, even without data rows."""
    layouts = [
        {"names": deduplicate_names(layout.columns), "paths": paths}
        for layout, paths in inspection.layouts.items()
    ]
    schema = "array<struct<names array<string>, paths array<string>>>"
    layouts_df = spark.sql("SELECT 1").select(
        inline(from_json(lit(json.dumps(layouts)), schema))
    )
    files_df = layouts_df.select(explode("paths").alias("source_file"), "names")
    return files_df.select("source_file", explode("names").alias("column_name"))


def parse_with_schema(text_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the output of ``read_text`` to ``schema``, keeping ``source_file``.

    Columns not in the schema are kept as JSON in ``other_fields``. A row with a value that would be
    lost or rounded gets a ``reject_reason``. ``record`` holds every row's raw field values.
    """
    cast_columns = [
        column.name for column in schema if not isinstance(column.dataType, StringType)
    ]
    raw_names = {
        name: f"raw_{name}" if name in cast_columns else name for name in schema.names
    }
    extra_columns = [
        quoted(name)
        for name in text_df.columns
        if name not in (*raw_names, *METADATA_COLUMNS)
    ]
    extras_sql = (
        f"nullif(to_json(struct({', '.join(extra_columns)})), '{{}}')"
        if extra_columns
        else "NULL"
    )
    parsed_df = text_df.selectExpr(
        *map(_strict_cast_sql, schema),
        *(f"{name} AS {raw_names[name]}" for name in cast_columns),
        f"string({extras_sql}) AS other_fields",
        *METADATA_COLUMNS,
    )
    checks = ["if(malformed IS NOT NULL, 'wrong number of fields', NULL)"]
    checks += [
        f"if({raw_names[n]} IS NOT NULL AND {n} IS NULL, 'unparsable {n}', NULL)"
        for n in cast_columns
    ]
    raw_fields = [f"{raw_name} AS {name}" for name, raw_name in raw_names.items()]
    return parsed_df.selectExpr(
        *schema.names,
        "other_fields",
        "source_file",
        f"nullif(concat_ws('; ', {', '.join(checks)}), '') AS reject_reason",
        f"struct({', '.join(raw_fields)}, other_fields, malformed) AS record",
    )


def _strict_cast_sql(column: StructField) -> str:
    """Build SQL that casts a string column, giving null where a plain cast would guess or round."""
    name = quoted(column.name)
    data_type = column.dataType
    cast_sql = f"try_cast({name} AS {data_type.simpleString()})"
    if isinstance(data_type, DecimalType):
        pattern = rf"[+-]?\d*(\.\d{{0,{data_type.scale}}}0*)?"
    elif isinstance(data_type, DateType):
        pattern = ISO_DATE_PATTERN
    elif data_type == TIMESTAMP:
        pattern = ISO_TIMESTAMP_PATTERN
    else:
        return f"{cast_sql} AS {name}"
    return f"if({name} RLIKE r'^ *{pattern} *$', {cast_sql}, NULL) AS {name}"


def _list_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, str | None]]:
    """Yield each file except hidden markers, with a skip reason if its path or size excludes it."""
    root = files.qualify_path(spark, folder)
    for path, size in files.walk(spark, folder):
        in_hidden_folder = _HIDDEN_NAME_PATTERN.search(
            path, len(root), max(path.rindex("/"), len(root))
        )
        if not re.search(_CSV_NAME_PATTERN, path):
            if not (in_hidden_folder or _is_hidden(path)):
                yield path, "the name ends in neither .csv nor .csv.gz"
        elif in_hidden_folder:
            yield path, "a folder that starts with '_' or '.' holds unfinished or replaced files"
        elif _is_hidden(path) and not _is_splittable(path):
            yield path, "Spark cannot open this hidden name, and tasks cannot open this file"
        else:
            yield path, None if size else EMPTY_FILE_REASON


def _is_hidden(path: str) -> bool:
    return bool(_HIDDEN_NAME_PATTERN.match(path, path.rindex("/")))


def _is_splittable(path: str) -> bool:
    """Return whether a task can read the file from any byte offset."""
    return path.partition(":")[0] in files.TASK_SCHEMES and not _is_gzipped(path)


def _is_gzipped(path: str) -> bool:
    return path.lower().endswith(".gz")


def _read_raw_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read undecoded lines. No supported encoding uses the line-feed byte inside a character."""
    dfs = []
    if visible_paths := [
        files.escape_glob(path) for path in paths if not _is_hidden(path)
    ]:
        metadata_exprs = (
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block_start",
        )
        dfs.append(
            spark.read.text(visible_paths, lineSep="\n").selectExpr(
                "value", *metadata_exprs
            )
        )
    if hidden_sizes := {
        path: files.size(spark, path) for path in filter(_is_hidden, paths)
    }:
        metadata_exprs = "replace(path, '%', '%25') AS path", "block_start"
        dfs.append(
            csv_ranges.records(spark, hidden_sizes).selectExpr(
                "string(record) value", *metadata_exprs
            )
        )
    return stack(dfs).filter(~col("value").isin("", "\r"))


def _detect_legacy_encodings(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, str | None]:
    """Map each file to the first legacy encoding that decodes all its lines, or to None."""
    encodings = dict.fromkeys(paths)
    remaining = set(paths)
    for encoding in LEGACY_ENCODINGS:
        if remaining:
            undecodable = _find_undecodable_files(spark, sorted(remaining), encoding)
            encodings.update(dict.fromkeys(remaining - undecodable, encoding))
            remaining = undecodable
    return encodings


def _find_undecodable_files(
    spark: SparkSession, paths: Sequence[str], encoding: str
) -> set[str]:
    """Return the files with an undecodable line, decoding once per file per Arrow batch."""

    def find_decode_failures(batches):
        for batch in batches:
            lines_by_file = (
                pa.table(batch).group_by("path").aggregate([("line", "list")])
            )
            contents = pc.binary_join(lines_by_file["line_list"], b"\n").to_pylist()
            for path, content in zip(lines_by_file["path"].to_pylist(), contents):
                try:
                    content.decode(encoding)
                except UnicodeDecodeError:
                    yield pa.record_batch({"path": [path]})

    non_ascii_df = _read_raw_lines(spark, paths).filter(
        col("value").rlike(r"\P{ASCII}")
    )
    lines_df = non_ascii_df.selectExpr("path", "binary(value) AS line")
    return {
        unquote(path)
        for [path] in lines_df.mapInArrow(find_decode_failures, "path string")
        .distinct()
        .collect()
    }


def _read_full_header(spark: SparkSession, path: str, first_line: bytes) -> bytes:
    """Return the header record, which spans several lines if a column name has a line break."""
    if first_line.count(b'"') % 2 == 0:
        return first_line
    prefix = (
        first_line
        if _is_gzipped(path)
        else files.read_bytes(spark, path, MAX_HEADER_BYTES)
    )
    if (header := csv_ranges.first_record(prefix)) is None:
        raise csv.Error("the header has an unclosed quote")
    return header


def _parse_layout(header: str, encoding: str, spans_lines: bool) -> CsvLayout:
    header_line, carriage_return, next_char = _HEADER_PATTERN.match(header).groups()
    if not header_line:
        raise csv.Error("there is no header")
    line_end = "\r" if next_char else carriage_return + "\n"
    columns = (
        name or f"_c{index}"
        for index, name in enumerate(next(csv.reader([header_line])))
    )
    return CsvLayout(encoding, line_end, spans_lines or bool(next_char), tuple(columns))


def _find_column_name_error(columns: Sequence[str]) -> str | None:
    names = {name.lower() for name in columns}
    if len(names) < len(columns):
        return "the header names a column twice"
    if reserved := names & {*METADATA_COLUMNS, WRITE_COLUMN}:
        return f"the column name {min(reserved)} is reserved"
    return None


def _read_fields(
    spark: SparkSession, layout: CsvLayout, paths: Sequence[str]
) -> DataFrame:
    """Read fields by position, followed by ``source_file``, ``malformed`` and ``block_start``."""
    fields = [f"field_{index}" for index in range(len(layout.columns))]
    schema = ", ".join(f"{name} string" for name in [*fields, "malformed"])
    # Spark supports no Japanese encodings, but commas, quotes and line endings are the same bytes
    # in all of them. Such files are parsed as raw bytes and each field is decoded afterwards.
    charset = "UTF-8" if layout.encoding == "utf-8" else _RAW_BYTES_CHARSET
    dfs = []
    if files_to_split := _find_files_to_split(spark, layout, paths):
        dfs.append(
            _parse_ranges(spark, files_to_split, layout.line_end, charset, schema)
        )
    if native_paths := [
        files.escape_glob(path) for path in paths if path not in files_to_split
    ]:
        reader = spark.read.schema(schema).options(**_RECORD_OPTIONS, encoding=charset)
        df = reader.csv(
            native_paths,
            header=True,
            lineSep=layout.line_end,
            multiLine=layout.spans_lines,
        )
        path = "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path"
        dfs.append(
            df.selectExpr("*", path, "_metadata.file_block_start AS block_start")
        )
    df = stack(dfs)
    if layout.encoding != "utf-8":
        decode = _make_decoder(layout.encoding)
        df = df.withColumns({name: decode(name) for name in [*fields, "malformed"]})
    field_exprs = [f"nullif({name}, '') AS {name}" for name in fields]
    return df.selectExpr(
        *field_exprs, "path AS source_file", "malformed", "block_start"
    )


def _find_files_to_split(
    spark: SparkSession, layout: CsvLayout, paths: Sequence[str]
) -> dict[str, int]:
    """Return the sizes of hidden files and of large files that Spark would read in one task."""
    candidates = [
        p for p in paths if _is_splittable(p) and (layout.spans_lines or _is_hidden(p))
    ]
    sizes = {p: files.size(spark, p) for p in candidates}
    range_bytes = csv_ranges.get_range_bytes(spark)
    return {
        path: size
        for path, size in sizes.items()
        if size > range_bytes or _is_hidden(path)
    }


def _parse_ranges(
    spark: SparkSession,
    sizes: Mapping[str, int],
    line_end: str,
    charset: str,
    schema: str,
) -> DataFrame:
    records_df = csv_ranges.records(spark, sizes, line_end[-1]).filter(
        "block_start > 0"
    )
    records_df = records_df.filter(~col("record").isin(b"", line_end[:-1].encode()))
    # from_csv treats U+FFFF as a line ending, so records containing it are parsed as raw bytes too.
    needs_transcoding = lit(charset == "UTF-8") & contains(
        "record", lit("\uffff".encode())
    )
    text = when(
        needs_transcoding | lit(charset == _RAW_BYTES_CHARSET),
        F.decode("record", _RAW_BYTES_CHARSET),
    )
    text = text.otherwise(col("record").cast("string"))
    if line_end == "\r\n":
        text = regexp_replace(text, r"\r\z", "")
    parsed_df = records_df.withColumn("parsed", from_csv(text, schema, _RECORD_OPTIONS))
    parsed_df = parsed_df.withColumn("awkward", needs_transcoding)

    def extract_field(name: str) -> Column:
        transcode_sql = f"string(encode(parsed.{name}, '{_RAW_BYTES_CHARSET}'))"
        return expr(f"if(awkward, {transcode_sql}, parsed.{name}) AS {name}")

    return parsed_df.select(
        *map(extract_field, parsed_df.schema["parsed"].dataType.names),
        "path",
        "block_start",
    )


def _make_decoder(encoding: str) -> Callable[[str], Column]:
    """Build a UDF that takes fields read as raw bytes and decodes them with ``encoding``."""

    def transcode(text):
        return text.encode("latin-1").decode(encoding)

    @arrow_udf("string")
    def decode(raw):
        non_ascii_mask = pc.invert(pc.string_is_ascii(raw)).fill_null(False)
        values = raw.filter(non_ascii_mask).to_pylist()
        decoded = transcode("\0".join(values)).split("\0")
        if len(decoded) != len(values):
            decoded = list(map(transcode, values))
        return pc.replace_with_mask(raw, non_ascii_mask, pa.array(decoded, raw.type))

    return decode
