"""Column expressions for identifiers: empty checks, numbering, hashing and prefix rules."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    md5,
    pmod,
    regexp_extract,
    size,
    split,
    substring,
    unhex,
    when,
    xxhash64,
)

from supplyloom.functions.amounts import truncated_divide
from supplyloom.functions.columns import ColumnOrName, as_column

# These values determine how stored tables are partitioned; changing them requires a table rewrite.
DOCUMENTS_PER_BLOCK = 65_536
LOCATIONS_PER_BLOCK = 1024
BLOCKS_PER_DOUBLING = 1024
BLOCKS_WITHOUT_SERIAL = 256

# A series prefix, which may contain a year or a date, followed by a serial number.
_SERIAL_ID_PATTERN = r"\A(\D*+(?:\d{1,8}+\D++)?)(\d{1,18})\z"


def empty_to_null(value: ColumnOrName) -> Column:
    """Replace an empty-string ID from a source system with null."""
    value = as_column(value)
    return when(value != "", value)


def is_non_empty(value: ColumnOrName) -> Column:
    """Check whether an ID is neither null nor empty."""
    value = as_column(value)
    return value.isNotNull() & (value != "")


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Zero-pad a number to at least ``width`` digits. Unlike ``lpad``, this never truncates."""
    digits = as_column(number).cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), lit("0"))


def split_id(value: ColumnOrName) -> Column:
    """Split an ID on dashes, keeping empty segments."""
    return split(value, "-")


def drop_id_segment(value: ColumnOrName, position: int, of: int) -> Column:
    """Remove the segment at ``position`` (1-based) from IDs with exactly ``of`` segments."""
    segments = split_id(value)
    remaining = concat(
        F.slice(segments, 1, position - 1), F.slice(segments, position + 1, of)
    )
    return when(size(segments) == of, array_join(remaining, "-")).otherwise(
        as_column(value)
    )


def surrogate_key(prefix: str, *parts: ColumnOrName) -> Column:
    """Build a deterministic key: the prefix plus eight hex digits of the joined parts' MD5."""
    digest = md5(concat_ws("-", *(as_column(part).cast("string") for part in parts)))
    return concat(lit(prefix), F.hex(substring(unhex(digest), 1, 4)))


def map_by_prefix(
    value: ColumnOrName, rules: Iterable[tuple[str, object]], default: object
) -> Column:
    """Return the result of the first ``(prefix, result)`` rule matching the ID, or ``default``."""
    value = as_column(value)
    matches = [when(value.startswith(prefix), result) for prefix, result in rules]
    return coalesce(*matches, lit(default))


def id_block(value: ColumnOrName, block_size: int = DOCUMENTS_PER_BLOCK) -> Column:
    """Return an ID's partition key, shared by ``block_size`` consecutive numbers in its series.

    An upsert therefore rewrites a fixed number of documents per change, and recent documents are
    co-located. Once a series exceeds 2,048 blocks, the block size doubles whenever the serial
    numbers do, which limits a table with billions of rows to tens of thousands of partitions. IDs
    that don't end in a serial number are hash-partitioned into a fixed number of blocks.
    """
    series, digits = (
        regexp_extract(value, _SERIAL_ID_PATTERN, group) for group in (1, 2)
    )
    block = truncated_divide(digits.try_cast("bigint"), lit(block_size))
    doublings = greatest(
        length(F.bin(block)) - BLOCKS_PER_DOUBLING.bit_length(), lit(0)
    )
    serial_partition = xxhash64(
        series, doublings, call_function("shiftright", block, doublings)
    )
    hash_partition = pmod(xxhash64(value), lit(BLOCKS_WITHOUT_SERIAL))
    return when(block.isNotNull(), serial_partition).otherwise(hash_partition)
