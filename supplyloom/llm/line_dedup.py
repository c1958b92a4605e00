"""Line-level deduplication of boilerplate such as menus, licenses and cookie notices.

Lines are exploded, normalized and hashed, and only the hashes are counted. The positions to drop
are then joined back to their documents, so each text is shuffled once and never as individual
lines. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

from supplyloom.functions.columns import quoted
from supplyloom.llm import cluster
from supplyloom.llm.cluster import Scratch, ascii_lower, source_row_key, text_or_empty
from supplyloom.runtime import measured

# Space, tab, line feed, vertical tab, form feed and carriage return.
_WHITESPACE = " \t\n\v\f\r"


def remove_common_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from all but one of them.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A to Z; lines shorter than ``min_chars`` code points after trimming are always kept.
    Of the documents containing a common line, the one with the largest id keeps every occurrence.

    All rows and columns are returned, plus ``n_lines`` (the original line count) and ``n_dropped``,
    which overwrite existing columns of those names. A null or empty text counts as one empty line
    and is left unchanged, and a text with all lines removed becomes empty. Rows with the same id
    count as one document, so duplicate rows get the same result. Null ids are treated as a single
    id that sorts before all others.
    """
    source_col, dropped_col = (
        cluster.unique_column_name(docs, name) for name in ("source", "dropped")
    )
    with Scratch(docs.sparkSession) as scratch:
        lines_df = scratch.table(_hash_lines(docs, min_chars, id_col, text_col))
        common_df = scratch.table(
            _count_lines(lines_df).filter(col("documents") >= min_documents)
        )
        removals_df = measured(
            cluster.salted_join(lines_df, common_df, "digest", "source")
            .filter(~col("source.id").eqNullSafe(col("keeper")))
            .groupBy(col("source").alias(source_col))
            .agg(collect_set("position").alias(dropped_col))
        )
    # Use a shuffle hash join with the positions as the build side to avoid sorting the texts.
    keyed_df = docs.withColumn(source_col, source_row_key(id_col, text_col))
    joined_df = keyed_df.join(
        removals_df.hint("shuffle_hash"), source_col, "left"
    ).drop(source_col)
    return _reassemble_texts(joined_df, col(dropped_col), text_col).drop(dropped_col)


def _hash_lines(
    docs: DataFrame, min_chars: int, id_col: str, text_col: str
) -> DataFrame:
    """Return the ``source`` row key, ``position`` and 128-bit ``digest`` of each line.

    Lines shorter than ``min_chars`` after trimming are filtered out.
    """
    texts_df = docs.select(
        source_row_key(id_col, text_col), text_or_empty(text_col)
    ).toDF("source", "text")
    lines_df = texts_df.select(
        "source", posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(_WHITESPACE))
    digest = unhex(md5(ascii_lower(stripped))).alias("digest")
    return lines_df.filter(length(stripped) >= min_chars).select(
        "source", "position", digest
    )


def _count_lines(lines_df: DataFrame) -> DataFrame:
    """Aggregate by digest: distinct ``documents``, line count (``size``) and max id (``keeper``).

    Two-stage aggregation avoids skew: the first shuffle distributes a common line by document, and
    the second moves only partial counts.
    """
    per_document_df = lines_df.groupBy("digest", col("source.id").alias("id")).count()
    return per_document_df.groupBy("digest").agg(
        count("*").alias("documents"),
        F.sum("count").alias("size"),
        F.max("id").alias("keeper"),
    )


def _reassemble_texts(
    docs: DataFrame, dropped_positions: Column, text_col: str
) -> DataFrame:
    lines_col = cluster.unique_column_name(docs, "lines")
    lines = col(lines_col)
    text = col(quoted(text_col))
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    deduped_text = array_join(
        transform(kept_positions, lambda position: lines[position]), "\n"
    )
    result_columns = {
        text_col: when(
            dropped_positions.isNotNull() & text.isNotNull(), deduped_text
        ).otherwise(text),
        "n_lines": size(lines).cast("long"),
        "n_dropped": coalesce(array_size(dropped_positions), lit(0)).cast("long"),
    }
    return (
        docs.withColumn(lines_col, split(text_or_empty(text_col), "\n"))
        .withColumns(result_columns)
        .drop(lines_col)
    )
