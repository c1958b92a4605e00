"""Tests for the LLM jobs on realistic tables and the pipeline that chains their operators."""

import base64
import hashlib
import html
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from supplyloom.llm import jobs, statements
from supplyloom.runtime import measured
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import LONG_TEXT, replace_random_words, random_words
from tests.sample_rows import collect_sorted


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_copies, statements.EXACT_COPIES),
        (jobs.repeated_passages, statements.REPEATED_PASSAGES),
        (jobs.spelling_variants, statements.SPELLING_VARIANTS),
        (jobs.common_lines, statements.COMMON_LINES),
        (jobs.infilled_texts, statements.INFILLED_TEXTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    connection = duckdb.connect()
    connection.read_parquet(str(small_dir / "documents.parquet")).create_view(
        "documents"
    )
    result = job(spark, str(small_dir))
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def test_near_duplicates_match_brute_force(spark, small_dir, small_texts):
    actual = jobs.near_copies(spark, str(small_dir)).collect()
    assert {row.doc_id: row[1:3] for row in actual} == brute_force.near_copies(
        small_texts, 2
    )


def test_stored_and_packed_ids_match_tokenizer(
    spark, small_dir, small_texts, tokenizer_dir
):
    ids = brute_force.token_ids(
        tokenizer_dir / "word_bpe_49k.json", small_texts.values()
    )
    expected = {
        n: (len(row) + 1, brute_force.crc32([*row, 1]))
        for n, row in zip(small_texts, ids)
    }
    assert {
        row[0]: row[2:] for row in jobs.stored_tokens(spark, str(small_dir)).collect()
    } == expected

    ids = brute_force.token_ids(
        tokenizer_dir / "byte_bpe_50k.json", small_texts.values()
    )
    ids_by_doc = {doc_id: [*row, 2] for doc_id, row in zip(small_texts, ids)}
    packed_rows = jobs.packed_pieces(spark, str(small_dir)).collect()
    for row in packed_rows:
        assert row.ids_crc32 == brute_force.crc32(
            ids_by_doc[row.doc_id][row.start :][: row.length]
        )
    lengths = brute_force.check_sequence_lengths(packed_rows, 1024)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values()))
        and np.mean(lengths) > 0.98 * 1024
    )


def test_pages_and_sampled_pieces_round_trip(spark, small_dir):
    pages = dict(
        jobs.read_table(spark, str(small_dir), "pages")
        .select("page_id", "html")
        .collect()
    )

    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    extracted_df = jobs.page_texts(spark, str(small_dir)).select("page_id", "text")
    assert dict(extracted_df.collect()) == {
        n: extract_article(page) for n, page in pages.items()
    }
    min_ids = {page: n for n, page in sorted(pages.items(), reverse=True)}

    def build_expected_capture(page_id, page):
        digest = base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
        type_fields = (
            ("response", None)
            if min_ids[page] == page_id
            else ("revisit", min_ids[page])
        )
        return page_id, len(page.encode()), digest, *type_fields

    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    archived_df = jobs.archived_pages(spark, str(small_dir)).select(*columns)
    assert_same_rows(
        archived_df.collect(), map(build_expected_capture, pages, pages.values())
    )
    assert collect_sorted(
        jobs.sampled_pieces(spark, str(small_dir)).select("lossless").distinct()
    ) == [(True,)]


def test_toxicity_precision_and_recall_on_held_out_set(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scored_df = jobs.toxicity_scores(spark, input_dir).join(
        jobs.read_table(spark, input_dir, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    y_true, y_pred = np.array(
        [(row.toxic, row.predicted) for row in rows if row.held_out], bool
    ).T
    assert y_true[y_pred].mean() > 0.85 and y_pred[y_true].mean() > 0.85


def write_corpus(table, output_dir, texts, labels):
    docs = table(texts).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{output_dir}/documents.parquet")
    table(labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return jobs.read_table(docs.sparkSession, str(output_dir), "documents")


def test_each_stage_removes_expected_documents(spark, table, tmp_path):
    clean = {doc_id: " ".join(random_words(doc_id, 200)) for doc_id in range(60)} | {
        60: LONG_TEXT,
        None: "no id",
    }
    # The insult is made up for the test.
    toxic = {
        doc_id: f"{random_words(doc_id, 1)[0]} grobnak" for doc_id in range(100, 115)
    }
    passage = " ".join(random_words(3, 50))
    unique_text = " ".join(random_words("own", 50))
    duplicates = {
        200: clean[1],
        201: " ".join(replace_random_words(random_words(2, 200), 0, 1)),
        202: f"own\nwords {passage} {unique_text}",
        203: passage,
        204: "",
        205: None,
    }
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in [*range(50), *range(100, 112)]]
    rows = [*(clean | toxic | duplicates).items(), (0, clean[0])]
    docs = write_corpus(table, tmp_path, rows, labels)
    remaining_ids, schema = {doc_id for doc_id, _ in rows}, docs.schema
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic, {1, 204}, {201}, {203}]
    ):
        docs, remaining_ids = measured(
            stage(spark, docs, str(tmp_path))
        ), remaining_ids - set(removed_ids)
        assert {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids
        assert docs.schema == schema
    texts = clean | duplicates | {202: f"own\nwords {unique_text}"}
    expected = sorted(
        ((n, texts[n], texts[n] and len(texts[n]), "other") for n in remaining_ids),
        key=str,
    )
    assert collect_sorted(docs, "doc_id", "text", "n_chars", "n_words") == expected
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {
        n for row in sequences.select("doc_ids").collect() for n in row.doc_ids
    } == remaining_ids


def test_output_sequences_reconstruct_cleaned_documents(
    spark, small_dir, tokenizer_dir, tmp_path
):
    corpus_pipeline.run(spark, str(small_dir), str(tmp_path))
    docs = pyarrow.parquet.read_table(tmp_path / "cleaned_documents").to_pydict()
    chunks, reconstructed = [], defaultdict(list)
    for row in pyarrow.parquet.read_table(tmp_path / "sequences").to_pylist():
        assert len(row["ids"]) == 1024 and set(row["ids"][sum(row["lengths"]) :]) <= {
            jobs.END_ID
        }
        ids = (
            row["ids"][offset : offset + n]
            for offset, n in zip(row["offsets"], row["lengths"])
        )
        chunks += zip(row["doc_ids"], row["starts"], ids)
    for doc_id, _, ids in sorted(chunks):
        reconstructed[doc_id] += ids
    expected = brute_force.token_ids(tokenizer_dir / "byte_bpe_50k.json", docs["text"])
    assert reconstructed == {
        n: [*ids, jobs.END_ID] for n, ids in zip(docs["doc_id"], expected)
    }


def test_empty_corpus_produces_no_sequences(spark, table, tmp_path):
    write_corpus(table, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
