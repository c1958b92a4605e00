"""Tests for chunking documents and bin packing the chunks into sequences."""

import math
import random

import pytest
from pyspark.sql.functions import col

from supplyloom.llm import packing
from supplyloom.llm.tokenizing import Vocabulary
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, LONG_TEXT


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert packing.pack_best_fit([5, 7, 3, 4, 1, 0], 10) == (
        [0, 1, 1, 0, 0, 0],
        [0, 0, 7, 5, 9, 10],
    )


@pytest.mark.parametrize("longest", [70, 100])
def test_grouped_packing_is_close_to_global_best_fit(spark, longest):
    rng, loads = random.Random(1), []
    lengths = [rng.randint(20, longest) for _ in range(2000)]
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= 100]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    chunks_df = spark.createDataFrame([(length,) for length in lengths], "length int")
    global_loads, grouped_loads = (
        brute_force.check_sequence_lengths(
            packing.pack_chunks(chunks_df, 100, size).collect(), 100
        )
        for size in (2000, 250)
    )
    assert sorted(global_loads) == sorted(loads) and len(grouped_loads) < 1.03 * len(
        loads
    )


def test_assembles_chunks_with_null_token_ids_or_doc_id(spark):
    schema = "doc_id long, start long, length long, ids array<int>, sequence_id long, offset long"
    packed_df = spark.createDataFrame(
        [(None, 0, 1, [7], 5, 0), (1, 0, None, None, 5, 1)], schema
    )
    [sequence] = packing.assemble_sequences(packed_df, 0, 2).collect()
    assert tuple(sequence) == (5, [7, 0], [None, 1], [0, 0], [0, 1], [1, None])
    assert packing.assemble_sequences(packed_df.limit(0), 0, 2).isEmpty()


def test_sequences_contain_each_document_exactly_once(spark, table, tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, LONG_TEXT]
    chunks_df = packing.chunk_documents(
        table(enumerate(texts)), Vocabulary(spark, str(path)), 64, end_id=2
    )
    packed_df = packing.pack_chunks(chunks_df, 64)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df, -1, 64).collect()
    }
    reconstructed = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").drop("ids").collect():
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        reconstructed[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ]
    assert reconstructed == [[*ids, 2] for ids in brute_force.token_ids(path, texts)]
    assert {len(ids) for ids in sequences.values()} == {64}
    assert sum(64 - ids.count(-1) for ids in sequences.values()) == sum(
        map(len, reconstructed)
    )


def test_merging_underfull_bins_reduces_sequence_count(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 40) for _ in range(1500)]
    chunks_df = spark.createDataFrame([(length,) for length in lengths], "length int")

    def count_sequences(fill_threshold):
        packed_df = packing.pack_chunks(
            chunks_df, 1000, group_size=16, fan_in=4, nearly_full=fill_threshold
        )
        loads = brute_force.check_sequence_lengths(packed_df.collect(), 1000)
        assert sum(loads) == sum(lengths)
        return len(loads)

    assert (
        count_sequences(0.99)
        < 1.1 * math.ceil(sum(lengths) / 1000)
        < count_sequences(0) / 2
    )


def test_handles_null_empty_and_oversized_chunks(spark, table, tokenizer_dir):
    rows = [(None, 6)] * 30 + [(1, None), (1, 0), (2, 10)]
    chunks_df = table(rows, "doc_id long, n long").withColumn("length", col("n"))
    packed_rows = packing.pack_chunks(chunks_df, 10, group_size=8, fan_in=8).collect()
    assert len(packed_rows) == 33 and {row.item for row in packed_rows} == {"other"}
    assert sorted(brute_force.check_sequence_lengths(packed_rows, 10)) == [6] * 30 + [
        10
    ]
    with pytest.raises(Exception, match="between 0 and 5"):
        packing.pack_chunks(chunks_df, 5)
    vocabulary = Vocabulary(spark, str(tokenizer_dir / "byte_bpe_50k.json"))
    no_tokens_df = packing.chunk_documents(
        table([(None, None), (None, "")]), vocabulary, 8
    )
    assert packing.pack_chunks(no_tokens_df, 8).isEmpty()
    assert packing.chunk_documents(table([]), vocabulary, 8, end_id=2).isEmpty()
