"""Shared fixtures for the text operator tests."""

import os
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql.functions import lit

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"id key salt size digest content block item group length offset score source node".split(),
    *"keep_id kept n_words sequence_id piece_ids payload page others original a.`b".split(),
]


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Directory of tokenizer vocabulary files."""
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir):
    """Directory of realistic tables with a few hundred documents."""
    return data_dir / "sf0.001"


@pytest.fixture(scope="session")
def small_texts(small_dir):
    """Texts of the documents in ``small_dir``, keyed by document id."""
    rows = pyarrow.parquet.read_table(small_dir / "documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="session")
def table(spark):
    """Factory that builds a DataFrame from rows, with extra columns to expose name collisions."""

    def create_df(rows, schema="doc_id long, text string"):
        df = spark.createDataFrame(
            spark.sparkContext.parallelize(list(rows), 2), schema
        )
        return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMN_NAMES})

    return create_df
