"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its exact inverse.

Each text is split at two random unit boundaries, and the middle is moved to the end. A UDF stores
per-block unit and code point counts in a Fenwick tree, uses it to find the block containing each
split point, and scans only that block for the boundary. The UDF returns three integers per text;
slicing and concatenation use built-in Spark functions.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from supplyloom.functions.columns import ColumnOrName, as_column
from supplyloom.llm import cluster
from supplyloom.llm.arrays import SLICE_BYTES, IS_WHITESPACE, Ragged, slice_by_size
from supplyloom.llm.cluster import text_or_empty
from supplyloom.llm.fenwick import MarkIndex

UNITS = ("line", "word", "character")

_UNIT_ENDS, _CODE_POINTS = 0, 1
_SPLIT_COLUMNS = ("n_units", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class InfillingConfig:
    """Split unit, sampling rates and sentinel markers for the FIM transformation.

    A 'line' includes its trailing line feed and a 'word' includes its trailing ASCII whitespace;
    whitespace at the start of a text also counts as a word. ``percent`` is the percentage of texts
    to transform, and ``spm_percent`` is the percentage of those that put the suffix first.
    ``markers`` precede the prefix, suffix and middle, respectively. ``block_bytes`` affects
    performance only.
    """

    unit: str = "line"
    percent: int = 100
    spm_percent: int = 50
    seed: int = 0
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    block_bytes: int = 256

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(
                f"unknown unit {self.unit!r}; choose from {', '.join(UNITS)}"
            )
        nested = any(a in b for a, b in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if nested or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError("markers that can overlap could not be found again")


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply FIM, adding ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    With form 'psm', ``output`` is the prefix, suffix and middle, each preceded by its marker; 'spm'
    puts the suffix first. Any segment may be empty. Texts that are not sampled, are empty or null,
    or contain a marker get form 'plain': the output is the input text (empty if null), and the
    prefix and middle lengths are null.

    Split points and form depend only on the seed, row key and text, so duplicate rows and retries
    produce the same result. A null key is treated as an empty string. Input columns are preserved
    unless they share a name with one of the five result columns, which overwrite them.
    """
    text = text_or_empty(text_col)
    splits_col = cluster.unique_column_name(docs, "cuts")
    digest = sha2(concat(lit(f"{config.seed}:"), text_or_empty(key_col)), 256)
    first_draw, second_draw, sample_draw, order_draw = (
        conv(substring(digest, start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    )

    def find_batch_splits(texts: pa.Array, *draws: pa.Array) -> pa.Array:
        draw_matrix = np.stack([column.to_numpy() for column in draws])
        slices = slice_by_size(
            Ragged.of_texts(texts).lengths + config.block_bytes, SLICE_BYTES
        )
        splits = [
            find_split_points(Ragged.of_texts(texts[s]), draw_matrix[:, s], config)
            for s in slices
        ]
        return pa.StructArray.from_arrays(list(np.hstack(splits)), _SPLIT_COLUMNS)

    splits_udf = cluster.batch_udf(
        find_batch_splits, ", ".join(f"{name} long" for name in _SPLIT_COLUMNS)
    )
    n_units, prefix_chars, middle_chars = (
        col(splits_col)[name] for name in _SPLIT_COLUMNS
    )
    is_plain = (text == "") | (sample_draw % 100 >= config.percent)
    for marker in config.markers:
        is_plain |= text.contains(marker)
    suffix_first = order_draw % 100 < config.spm_percent
    prefix, suffix, middle = _split_with_markers(
        text, prefix_chars, middle_chars, config.markers
    )
    context = when(suffix_first, concat(suffix, prefix)).otherwise(
        concat(prefix, suffix)
    )
    result_columns = {
        "n_units": n_units,
        "form": when(is_plain, "plain").when(suffix_first, "spm").otherwise("psm"),
        "prefix_chars": when(~is_plain, prefix_chars),
        "middle_chars": when(~is_plain, middle_chars),
        "output": when(is_plain, text).otherwise(concat(context, middle)),
    }
    splits_df = docs.withColumn(
        splits_col, splits_udf(text.cast("binary"), first_draw, second_draw)
    )
    return splits_df.withColumns(result_columns).drop(splits_col)


def restore_original_text(
    output: ColumnOrName,
    form: ColumnOrName,
    config: InfillingConfig = InfillingConfig(),
) -> Column:
    """Invert ``fill_in_middle``, returning the original text; null if the form is null or unknown."""
    output, form = as_column(output), as_column(form)
    prefix, suffix, middle = config.markers

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return substring_index(substring_index(output, end_marker, 1), start_marker, -1)

    middle_text = substring_index(output, middle, -1)
    return (
        when(form == "plain", output)
        .when(
            form == "psm",
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
    )


def find_split_points(
    texts: Ragged, draws: np.ndarray, config: InfillingConfig
) -> np.ndarray:
    """Return three rows: each text's unit count, and its prefix and middle lengths in code points.

    ``draws`` has two rows of random integers. Each selects one unit boundary per text, including
    the start and end of the text.
    """
    char_starts = texts.values & 0xC0 != 0x80
    index = MarkIndex(
        [_unit_end_mask(texts, char_starts, config.unit), char_starts],
        config.block_bytes,
    )
    base_counts = index.counts_before(texts.offsets)
    n_units = np.diff(base_counts[:, _UNIT_ENDS])
    ranks = base_counts[:-1, _UNIT_ENDS] + np.sort(draws % (n_units + 1), axis=0)
    middle_start, middle_end = (
        index.counts_through(_UNIT_ENDS, row)[:, _CODE_POINTS] for row in ranks
    )
    return np.stack(
        [
            n_units,
            middle_start - base_counts[:-1, _CODE_POINTS],
            middle_end - middle_start,
        ]
    )


def _unit_end_mask(texts: Ragged, char_starts: np.ndarray, unit: str) -> np.ndarray:
    """Return a mask of each unit's last byte, given a mask of each code point's first byte."""
    if unit == "line":
        ends = texts.values == ord("\n")
    elif unit == "word":
        is_space = IS_WHITESPACE[texts.values]
        ends = is_space & ~np.roll(is_space, -1)
    else:
        ends = np.roll(char_starts, -1)
    ends[texts.offsets[1:][texts.lengths > 0] - 1] = True
    return ends


def _split_with_markers(
    text: Column,
    prefix_chars: Column,
    middle_chars: Column,
    markers: tuple[str, str, str],
) -> list[Column]:
    """Split the text into prefix, suffix and middle, each preceded by its marker."""
    start = prefix_chars.cast("int")
    length = middle_chars.cast("int")
    segments = (
        left(text, start),
        substr(text, start + length + 1),
        substr(text, start + 1, length),
    )
    return [concat(lit(marker), segment) for marker, segment in zip(markers, segments)]
