"""Tests for tokenization, bit packing and token file I/O."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from supplyloom.llm import token_files
from supplyloom.llm.arrays import Ragged
from supplyloom.llm.tokenizing import Vocabulary, _Encoder
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, LONG_TEXT
from tests.test_lost_executors import losing_shuffle_output

EDGE_CASE_TEXT = st.text(" \n\t\r\x0b\x1c\x85\xa0 　'.,<sStlaZéΣİ̸́1表") | st.text()
SPECIAL_TOKENS = st.sampled_from(
    ["<|endoftext|>", "<|startoftext|>", "<|STARTOFTEXT|>", "<|", "|>"]
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request, tokenizer_dir):
    return _Encoder((tokenizer_dir / request.param).read_text())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        EDGE_CASE_TEXT | st.lists(EDGE_CASE_TEXT | SPECIAL_TOKENS).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    actual = encoder.encode(Ragged.of_texts(pa.array(texts)))
    assert encoder.by_word and [row.tolist() for row in actual.rows()] == expected


def test_parses_special_tokens_in_text_unless_disabled(spark, table, tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    docs = table([(1, "a <|endoftext|> b")])
    as_special, as_text = (
        Vocabulary(spark, path, flag).ids(docs.text) for flag in (False, True)
    )
    assert [50256 in ids for ids in docs.select(as_special, as_text).first()] == [
        True,
        False,
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding(
    spark, table, tokenizer_dir, tmp_path
):
    config = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "spaced.json"
    path.write_text(json.dumps(config))
    docs = table(enumerate(EDGE_CASE_TEXTS))
    actual = docs.select(Vocabulary(spark, str(path)).ids(docs.text)).collect()
    assert [row[0] for row in actual] == brute_force.token_ids(path, EDGE_CASE_TEXTS)


@pytest.mark.parametrize("bits", range(1, 32))
def test_packs_ids_at_exact_bit_width(bits):
    for count in (0, 1, 8, 77):
        ids = np.random.default_rng(count).integers(1 << bits, size=count)
        packed = token_files.pack(ids, bits)
        expected = sum(int(value) << bits * i for i, value in enumerate(ids))
        assert packed == expected.to_bytes(-(-count * bits // 8), "little")
        assert token_files.unpack(packed, bits, count).tolist() == ids.tolist()
    with pytest.raises(ValueError, match="fit"):
        token_files.pack(np.array([1 << bits]), bits)


def test_files_round_trip_in_order_and_support_random_access(
    spark, table, tokenizer_dir, tmp_path
):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT], -3),
        *[(2**62, "twice")] * 2,
        (2**62, "z"),
    ]
    path = tokenizer_dir / "word_bpe_49k.json"
    output_dir = str(tmp_path / "a b%20")
    end_id = 70_000
    with losing_shuffle_output(spark):
        token_files.write_token_files(
            table(rows[::-1]), output_dir, Vocabulary(spark, str(path)), end_id
        )
    Path(output_dir, "000000000-lost attempt.tokens").write_bytes(b"half")
    actual = token_files.read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        [*ids, end_id]
        for ids in brute_force.token_ids(path, [text for _, text in rows])
    ]
    assert [(row.doc_id, row.ids) for row in actual] == [
        (n, ids) for (n, _), ids in zip(rows, expected)
    ]
    assert [row.start for row in actual] == [
        sum(map(len, expected[:n])) for n in range(len(rows))
    ]
    total_bytes = sum(file.stat().st_size for file in Path(output_dir).glob("*.tokens"))
    assert total_bytes < sum(map(len, expected)) * 17 / 8 + 2000

    longest_doc = max(actual, key=lambda row: len(row.ids))
    spans = [
        (longest_doc.file, longest_doc.position + start, 100)
        for start in (3, 65_500, 200_001)
    ]
    spans_df = spark.createDataFrame(
        [*spans, (None, 0, 1)], "file string, position long, length int"
    )
    for span in token_files.read_token_spans(spans_df, output_dir).collect():
        assert span.ids == longest_doc.ids[span.position - longest_doc.position :][:100]


def test_empty_table_writes_no_token_files_and_existing_output_is_rejected(
    spark, table, tokenizer_dir, tmp_path
):
    vocabulary = Vocabulary(spark, str(tokenizer_dir / "word_bpe_49k.json"))
    assert token_files.write_token_files(table([]), str(tmp_path), vocabulary).isEmpty()
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        token_files.write_token_files(table([]), str(tmp_path), vocabulary)
    with pytest.raises(ValueError, match="not a complete"):
        token_files.TokenFile(pa.BufferReader(b"half"))
