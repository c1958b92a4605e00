"""Main text extraction from web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log odds that each node's subtree contains main text. Thresholding nodes
independently could keep a paragraph but drop its container, so decoding selects the most likely
set of nodes in which every selected node's parent is also selected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, length, make_valid_utf8, xxhash64

from supplyloom.llm import cluster
from supplyloom.llm.arrays import Ragged, slice_by_size
from supplyloom.llm.boosting import BoostedTrees
from supplyloom.llm.cluster import text_or_empty
from supplyloom.llm.dom import PageBatch
from supplyloom.llm.page_layouts import SyntheticPage

_PARSE_BATCH_BYTES = 256 << 10


def train_extractor(
    pages: DataFrame,
    max_pages: int = 300,
    max_nodes_per_page: int = 500,
    practice_pages: int = 900,
    html_col: str = "html",
) -> BoostedTrees:
    """Train the extractor on synthetic pages and a bounded sample of ``pages``, chosen by HTML hash.

    Labels come from a page's ``data-main`` attributes if present, otherwise from its ``article`` or
    ``main`` element. Unlabeled, null and duplicate pages are skipped. With an empty input, only the
    synthetic pages are used; ``practice_pages`` sets their number. The sample is capped by
    ``max_pages`` and by ``max_nodes_per_page``, with larger pages sampled at a fixed stride.
    Neither limit applies to extraction.
    """

    def build_examples(documents: list[str]) -> np.ndarray:
        """Return a feature matrix with the label as its last column."""
        parsed = PageBatch(documents)
        usable, labels = parsed.targets()
        page_sizes = parsed.end[parsed.root] - parsed.root
        stride = -(-page_sizes // max_nodes_per_page)
        usable &= (np.arange(len(page_sizes)) - parsed.root) % stride == 0
        return np.column_stack([parsed.features(), labels])[usable]

    def featurize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        serialized = [
            build_examples([html]).tobytes() for html in batch["html"].to_pylist()
        ]
        yield pa.record_batch(
            {"key": batch["key"], "examples": pa.array(serialized, pa.binary())}
        )

    html = make_valid_utf8(text_or_empty(html_col))
    keyed_df = pages.select(xxhash64(html).alias("key"), html.alias("html"))
    sample_keys_df = keyed_df.select("key").distinct().orderBy("key").limit(max_pages)
    sample_df = keyed_df.join(broadcast(sample_keys_df), "key").dropDuplicates(["key"])
    sample_rows = sorted(
        cluster.map_batches(
            sample_df, featurize_batch, "key long, examples binary"
        ).collect()
    )
    synthetic_examples = build_examples(
        [SyntheticPage(seed).html for seed in range(max(practice_pages, 1))]
    )
    real_examples = np.frombuffer(
        b"".join(row.examples for row in sample_rows), np.float32
    )
    examples = np.vstack(
        [synthetic_examples, real_examples.reshape(-1, synthetic_examples.shape[1])]
    )
    return BoostedTrees.fit(np.ascontiguousarray(examples[:, :-1]), examples[:, -1])


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, html_col: str = "html"
) -> DataFrame:
    """Add ``text``, the main text of the whole page, and its length ``n_chars`` to every row.

    Character references are decoded, and whitespace within and between blocks is collapsed to one
    space. Null pages and pages without main text yield an empty string. Malformed HTML is parsed on
    a best-effort basis. The result depends only on the HTML, so duplicate rows get the same text.
    Existing ``text`` and ``n_chars`` columns are overwritten.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        slices = slice_by_size(Ragged.of_texts(documents).lengths, _PARSE_BATCH_BYTES)
        texts = (
            extract_batch_texts(documents[chunk].to_pylist(), model) for chunk in slices
        )
        return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in texts])

    extract_udf = cluster.batch_udf(extract_batch, "string")
    extracted_df = pages.withColumn(
        "text", extract_udf(make_valid_utf8(text_or_empty(html_col)))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_batch_texts(documents: list[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each HTML document in a batch."""
    pages = PageBatch(documents)
    has_text = pages.below(pages.chars) > 0
    margins = np.zeros(len(has_text))
    margins[has_text] = model.margins(pages.features()[has_text])
    selected = decode_tree(pages.parent.tolist(), margins.tolist())
    fragments = [
        text if keep else " " * bool(text) for text, keep in zip(pages.texts, selected)
    ]
    bounds = pages.bounds.tolist()
    return [
        " ".join("".join(fragments[start:end]).split())
        for start, end in zip(bounds, bounds[1:])
    ]


def decode_tree(parents: list[int], margins: list[float]) -> list[bool]:
    """Select the nodes that maximize total log odds, never selecting a node without its parent.

    Parents must precede their children, and a root is its own parent.
    """
    gains = list(margins)
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    selected = []
    for node, parent in enumerate(parents):
        selected.append(gains[node] > 0 and (parent == node or selected[parent]))
    return selected
