"""Tests for main-text extraction from HTML. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from supplyloom.llm.boosting import BoostedTrees
from supplyloom.llm.html_extraction import (
    decode_tree,
    extract_main_text,
    extract_batch_texts,
    train_extractor,
)
from supplyloom.llm.page_layouts import SyntheticPage
from tests.llm.texts import LONG_TEXT

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town stood in water. Nobody was hurt."
SECOND_PARAGRAPH = "Crews worked through the day to clear the drains, while shops along the quay stayed shut."
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>World</a><li><a href=/b>Sport</a></ul>"
PAGES = {
    "semantic": f"""<!DOCTYPE html><title>Site</title><style>p {{}}</style><body>
        <header><h1>The Daily Example</h1><nav>{MENU}</nav></header>
        <div class="cookie-notice">We use cookies to make this site work. Is that fine?</div>
        <main><article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<script>var t = "</p>";</script>
        <div class="ad">Buy boots today, at half price.</div><p>{SECOND_PARAGRAPH}</p>
        <form><label>Your address</label><input><button>Subscribe</button></form></article>
        <section id="comments"><article><p>{SECOND_PARAGRAPH} I saw it all.</p></article></section></main>
        <aside><p>{FIRST_PARAGRAPH}</p></aside><footer>&copy; Example</footer>""",
    "named": f"""<body class="has-sidebar"><div id="topNav">{MENU}</div><div id="page">
        <div class="post-content"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><!-- ad --><p>{SECOND_PARAGRAPH}</p></div>
        <div class="comment-list"><div><b>Reader</b><p>{FIRST_PARAGRAPH} So sad.</p></div></div>
        <div class="sidebar"><h3>Most read</h3>{MENU}</div></div>
        <div class="site-footer">All rights reserved.</div>""",
    "in a form": f"""<form><div class="with-sidebar"><div class="post"><h1>Flood</h1><p>{FIRST_PARAGRAPH}
        <p>{SECOND_PARAGRAPH}</div><div class="sidebar">Our town in pictures.</div></div></form>""",
    "bare": f"""<body><div>{MENU}</div><div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>
        <div><h3>More</h3>{MENU}</div></div><div><a href=/c>Imprint</a> Example Ltd</div>""",
}


@pytest.fixture(scope="module")
def model(table):
    return train_extractor(
        table([(1, None), (1, None), (None, "")], "page_id long, html string")
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(model, layout):
    assert extract_batch_texts([PAGES[layout]], model) == [
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            f'<section id="legal-background"><h2>The law</h2><p>{SECOND_PARAGRAPH}</section>',
            f"The law {SECOND_PARAGRAPH}",
        ),
        (
            f'<section id="discussion"><h2>Why</h2><p>{SECOND_PARAGRAPH}</section>',
            f"Why {SECOND_PARAGRAPH}",
        ),
        ('<h2 id="social-impact">Social impact</h2>', "Social impact"),
        ('<h3 id="cookie-recipes">Cookie recipes</h3>', "Cookie recipes"),
        (
            '<p>Read the <a class="related-link">report</a> today.</p>',
            "Read the report today.",
        ),
        (
            '<pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>',
            "x = 1 # one",
        ),
    ],
)
@pytest.mark.parametrize(
    "start", ["<article><h1>", '<article class="post category-social"><h2>']
)
def test_keeps_content_with_boilerplate_like_ids_and_classes(
    model, start, markup, text
):
    page = f"""<nav>{MENU}</nav>{start}Flood</{start[-3:]}<p>{FIRST_PARAGRAPH}</p>{markup}
        <div class="gpt-ad-728">Buy boots today.</div><p>{SECOND_PARAGRAPH}</p>
        <div class="social-icons"><a>Post</a> <a>Mail</a></div>
        <section id="comments"><h2>Comments</h2><p>{FIRST_PARAGRAPH} So sad.</p></section></article>
        <footer>Example Ltd</footer>"""
    assert extract_batch_texts([page], model) == [
        f"Flood {FIRST_PARAGRAPH} {text} {SECOND_PARAGRAPH}"
    ]


def test_exact_match_rate_is_high_on_unseen_layouts(model):
    pages = [SyntheticPage(seed) for seed in range(100_000, 100_300)]
    texts = extract_batch_texts([page.html for page in pages], model)
    assert np.mean([text == page.main_text for text, page in zip(texts, pages)]) > 0.85


def test_handles_malformed_and_edge_case_html(table, model):
    def build_article(inner_html):
        return f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{inner_html}</article>"

    suffixes = {
        "<p>a&amp;b &#x41;&#66; &eacute;&nbsp;\n c</p>": " a&b AB é c",
        "<p>un<b>brok</b>en<br>line</i></p><p hidden>unseen</p>": " unbroken line",
        "<ul><li>one<li>two</ul><table><td>3<td>4</table>": " one two 3 4",
        f"<p>&#{'9' * 5000}; {'<span>' * 5000}deep": " \N{REPLACEMENT CHARACTER} deep",
        f"<p>&#{'0' * 5000}65;</p>": " A",
        f"<p>{LONG_TEXT}</p>": f" {LONG_TEXT}",
    }
    expected = {
        build_article(markup): f"Flood {FIRST_PARAGRAPH}{suffix}"
        for markup, suffix in suffixes.items()
    }
    expected |= {None: "", "": "", "<p> </p><![x[ <a href='": ""}
    pages_df = table(
        [(None, html) for html in expected] * 2, "page_id long, html string"
    )
    rows = extract_main_text(pages_df, model).collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        (t, len(t)) for t in expected.values()
    ] * 2
    assert extract_main_text(pages_df.limit(0), model).isEmpty()


def test_learns_site_specific_layout_from_annotated_pages(table):
    def build_page(index, label=""):
        quote = f"<blockquote{label}>{'Short. ' * (1 + index % 5)}</blockquote>"
        return f"<body><aside>{quote}</aside><table><tr><td>{SECOND_PARAGRAPH * (1 + index % 7)}</table>"

    annotated_df = table(
        [(build_page(n, " data-main"),) for n in range(35)], "html string"
    )
    assert extract_batch_texts(
        [build_page(0)], train_extractor(annotated_df, practice_pages=20)
    ) == ["Short."]


def test_decode_tree_finds_highest_scoring_rooted_subtree():
    rng = random.Random(0)
    for _ in range(50):
        parents = [0, *(rng.randrange(node) for node in range(1, 8))]
        margins = [rng.uniform(-1, 1) for _ in parents]
        masks = product([False, True], repeat=len(parents))
        valid_masks = [
            mask
            for mask in masks
            if all(mask[p] for p, selected in zip(parents, mask) if selected)
        ]
        assert decode_tree(parents, margins) == list(
            max(valid_masks, key=lambda mask: np.dot(mask, margins))
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] * features[:, 2] > 0.5)
    trees = BoostedTrees.fit(features[:3000], labels[:3000].astype(float))
    assert np.mean((trees.margins(features[3000:]) > 0) == labels[3000:]) > 0.93
