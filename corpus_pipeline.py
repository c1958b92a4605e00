"""Pipeline from raw documents to packed training sequences, built on ``supplyloom.llm``.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. All but the last preserve the input columns, regardless of their names or nulls. Texts
are never truncated, null text is treated as empty, and empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from supplyloom.functions.columns import quoted
from supplyloom.llm import exact_dedup, jobs, near_dedup, substring_dedup, toxicity
from supplyloom.runtime import measured
from supplyloom.sources.output import Output


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    IDs do not affect the result. Empty texts are kept; duplicate rows are kept or dropped together.
    """
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest ID.

    Null and empty texts collapse to a single row, as do duplicate rows. Null IDs rank last.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts that share 80% of their five-word shingles and keep the smallest ID of each.

    Texts without words are all kept. Duplicate rows are kept or dropped together. Null IDs rank
    last.
    """
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.LSHForestConfig(shingle_words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that occur earlier, and drop texts left with no words.

    Other texts, including null and empty ones, are unchanged. Null IDs sort last, and only one copy
    of a duplicate row keeps its spans. ``n_chars`` is recomputed for modified texts.
    """
    input_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    deduped_df = substring_dedup.remove_duplicate_substrings(input_df, window=50)
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    other_cols = col("others")
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            other_cols["n_chars"]
        )
        retained_df = retained_df.withColumn(
            "others", other_cols.withField("n_chars", n_chars)
        )
    return retained_df.select("others.*", "text").select(*map(quoted, docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 token IDs, each with a list of its segments.

    An empty text becomes one segment containing only the end token. Null IDs and duplicate rows are
    also packed.
    """
    return jobs.training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]

# Tables written to the output directory, by stage: the cleaned texts and the training sequences.
STAGE_OUTPUT_NAMES = {"substring_dedup": "cleaned_documents", "packing": "sequences"}


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write ``STAGE_OUTPUT_NAMES`` and return the sequences.

    Each stage's result is written as Parquet and read by the next. If ``output_dir`` is not set,
    results are written to a new directory in the shared scratch space.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    output = Output(spark, output_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        docs = (
            output.write(STAGE_OUTPUT_NAMES[name], stage_df)
            if name in STAGE_OUTPUT_NAMES
            else measured(stage_df)
        )
    return docs
