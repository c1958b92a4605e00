"""Jobs that run the operators with production settings on ``documents``, ``labels`` and ``pages``.

Each job returns one row per input row or chunk, with checksums in place of large outputs. Jobs that
write files use ``output_dir``, which defaults to a new directory in the shared scratch space.
Vocabulary files are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, regexp_replace, sha2, size, trim

from supplyloom.llm import (
    cluster,
    exact_dedup,
    html_extraction,
    infilling,
    line_dedup,
    near_dedup,
    packing,
    piece_sampling,
    spelling,
    substring_dedup,
    token_files,
    toxicity,
    warc,
)
from supplyloom.llm.tokenizing import Vocabulary
from supplyloom.runtime import new_scratch_path
from supplyloom.sources import files

SEQUENCE_TOKENS, END_ID = 1024, 2
MIN_WORD_LENGTH = 5


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(files.escape_glob(f"{input_dir}/{name}.parquet"))


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact duplicate documents, keeping the one with the largest id in each group."""
    duplicates_df = exact_dedup.find_exact_duplicates(
        read_table(spark, input_dir, "documents")
    )
    return duplicates_df.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def sampled_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and decode it to check the round trip."""
    model_path = _vocabulary_path(tokenizer_dir, "piece_bpe_32k.model")
    sampled_df = piece_sampling.sample_pieces(
        read_table(spark, input_dir, "documents"), model_path
    )
    return piece_sampling.decode_pieces(sampled_df, model_path).select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == cluster.text_or_empty("text")).alias("lossless"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text from every web page."""
    pages = read_table(spark, input_dir, "pages")
    extracted_df = html_extraction.extract_main_text(
        pages, html_extraction.train_extractor(pages)
    )
    return extracted_df.select("page_id", "url", "text", "n_chars")


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents (at least 80% word bigram overlap), keeping the smallest id."""
    config = near_dedup.LSHForestConfig(shingle_words=2, percent=80)
    return near_dedup.find_near_duplicates(
        read_table(spark, input_dir, "documents"), config
    )


def stored_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to bit-packed token files, then read them back and summarize each one."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary(spark, _vocabulary_path(tokenizer_dir, "word_bpe_49k.json"))
    docs = read_table(spark, input_dir, "documents")
    token_files.write_token_files(docs, output_path, vocabulary, end_id=1)
    return token_files.read_token_files(spark, output_path, as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove spans of 20 or more words that occur earlier, and report removals per document."""
    deduped_df = substring_dedup.remove_duplicate_substrings(
        read_table(spark, input_dir, "documents"), window=20
    )
    # The regex skips single spaces, which are the most common separator and need no replacement.
    normalized_text = trim(
        regexp_replace(cluster.text_or_empty("text"), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each chunk."""
    chunks_df = _tokenize_into_chunks(
        read_table(spark, input_dir, "documents"), tokenizer_dir, as_bytes=True
    )
    checksums_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_chunks(checksums_df, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out for testing."""
    docs = read_table(spark, input_dir, "documents")
    scored_df = toxicity.score_toxicity(docs, toxicity_model(docs, input_dir))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and list its captures."""
    output_path = output_dir or new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, input_dir, "pages"), output_path)
    return warc.list_captures(warc.read_archive(spark, output_path))


def spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each word to a spelling at edit distance 1 that is at least twice as frequent."""
    docs = read_table(spark, input_dir, "documents")
    return variants_among(spelling.extract_words(docs, MIN_WORD_LENGTH))


def common_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters found in 3+ documents, and report removals per document."""
    docs = read_table(spark, input_dir, "documents")
    deduped_df = line_dedup.remove_common_lines(docs, min_documents=3, min_chars=20)
    digest = sha2(cluster.text_or_empty("text"), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_dropped", digest)


def infilled_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle to each document and invert it to check the round trip."""
    config = infilling.InfillingConfig(unit="line", percent=100, spm_percent=50, seed=7)
    return infilling.fill_in_middle(
        read_table(spark, input_dir, "documents"), config
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(infilling.restore_original_text("output", "form", config), 256).alias(
            "restored_sha256"
        ),
    )


def variants_among(occurrences: DataFrame) -> DataFrame:
    """Compute ``spelling_variants`` for any DataFrame with one row per ``word`` occurrence."""
    return spelling.group_variants(
        spelling.count_words(occurrences, MIN_WORD_LENGTH, min_count=3)
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences, padded with the end-of-document id."""
    return packing.pack_sequences(
        _tokenize_into_chunks(docs, tokenizer_dir), END_ID, SEQUENCE_TOKENS
    )


def toxicity_model(docs: DataFrame, input_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model using the labels in ``input_dir``, excluding the held-out split."""
    labels = read_table(docs.sparkSession, input_dir, "labels")
    return toxicity.train_toxicity(docs, labels.filter(~_is_held_out()))


def _tokenize_into_chunks(
    docs: DataFrame, tokenizer_dir: str | None, as_bytes: bool = False
) -> DataFrame:
    vocabulary = Vocabulary(
        docs.sparkSession, _vocabulary_path(tokenizer_dir, "byte_bpe_50k.json")
    )
    return packing.chunk_documents(docs, vocabulary, SEQUENCE_TOKENS, END_ID, as_bytes)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def _vocabulary_path(tokenizer_dir: str | None, name: str) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"
