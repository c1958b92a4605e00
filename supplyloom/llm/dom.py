"""Parse web pages into flattened DOM trees and extract per-node features."""

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from supplyloom.llm.arrays import lengths_to_offsets

# Block-level elements, grouped by role. All other elements are inline.
TAG_KINDS = {
    "text": "#text",
    "page": "#page html body",
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "box": "div section center figure figcaption details summary address hr",
    "content": "article main",
    "header": "header",
    "furniture": "nav menu footer aside dialog",
    "form": "form fieldset legend label button select option textarea",
}
# Keywords in class, id and role attributes, grouped by the page section they suggest.
ATTRIBUTE_HINTS = {
    "content": "article content main post entry story text body prose",
    "header": "header masthead head top topbar logo brand",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc links tags",
    "footer": "footer foot bottom copyright legal contentinfo colophon",
    "sidebar": "sidebar side aside widget rail complementary related recommended share social",
    "advert": "ad ads adv advert advertisement adsbygoogle sponsor sponsored promo banner",
    "notice": "cookie cookies consent notice alert popup modal newsletter subscribe login search",
    "comment": "comment comments reply replies respond responses discussion disqus feedback",
}
# Hint keywords that are rarely the topic of an article.
TECHNICAL_WORDS = frozenset(
    """masthead topbar nav navbar breadcrumb breadcrumbs pagination pager toc footer contentinfo
    sidebar widget ad ads adv advert adsbygoogle promo cookie popup modal newsletter comment
    comments disqus""".split()
)
# Words that accompany a hint keyword and describe only an element's position or shape.
LAYOUT_WORDS = frozenset(
    """area bar block box buttons column container form global inline inner item items js left list
    outer page panel posts articles primary right secondary section site slot title unit user wrap
    wrapper""".split()
)
# Names with one of these prefixes classify the page rather than identify a section of it.
CLASSIFYING_WORDS = frozenset("category tag topic has with no is".split())
# Phrasing elements belong to their enclosing block, regardless of their class or id.
PHRASING_TAGS = frozenset(
    "a abbr b cite code dfn em font i kbd mark q samp small span strong sub sup time u var".split()
)
UNRENDERED_TAGS = frozenset(
    "script style title template noscript iframe svg object".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that block this if in between).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "option": (("option",), ("select",)),
}
# In training pages, "true" labels main content and "false" excludes elements nested within it.
LABEL_ATTRIBUTE = "data-main"

_FLAG_NAMES = [
    *(f"<{kind}>" for kind in TAG_KINDS),
    *ATTRIBUTE_HINTS,
    "vague",
    "vague comment",
]
_FLAG_BITS = {name: 1 << position for position, name in enumerate(_FLAG_NAMES)}
_TAG_FLAGS = {
    tag: _FLAG_BITS[f"<{kind}>"]
    for kind, tags in TAG_KINDS.items()
    for tag in tags.split()
}
_HINT_FLAGS = {
    word: _FLAG_BITS[hint]
    for hint, words in ATTRIBUTE_HINTS.items()
    for word in words.split()
}
_CONTENT_MASK = _FLAG_BITS["<content>"] | _FLAG_BITS["content"]
_BOILERPLATE_MASK = sum(
    _FLAG_BITS[name]
    for name in "<furniture> <form> menu footer sidebar advert notice comment".split()
)
_BOILERPLATE_TAG_MASK = _FLAG_BITS["<furniture>"] | _FLAG_BITS["<form>"]
_AMBIGUOUS_MASK = _FLAG_BITS["vague"] | _FLAG_BITS["vague comment"]
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
# Python cannot parse ints with thousands of digits. Eight digits already exceed the max code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


class Node(NamedTuple):
    """An element or text node. Nodes are in document order, so a subtree is a contiguous range."""

    parent: int
    depth: int
    marks: int
    marks_above: int
    label: bool | None
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    owns_node: bool
    last_block: int
    unrendered: bool


@lru_cache(maxsize=4096)
def _get_hint_flags(name: str, is_id: bool) -> int:
    """Return the flags for one class, role or id, or an ambiguous flag if it could name a topic.

    Ids are often generated from headings, as in ``legal-background``, so they need more evidence.
    """
    words = [token.lower() for token in _TOKEN_PATTERN.findall(name)]
    flags = sum({_HINT_FLAGS.get(word, 0) for word in words})
    all_words_known = all(word in _HINT_FLAGS or word in LAYOUT_WORDS for word in words)
    num_signals = (
        all_words_known + (not TECHNICAL_WORDS.isdisjoint(words)) + (not is_id)
    )
    if not flags & _BOILERPLATE_MASK or (
        num_signals >= 2 and words[0] not in CLASSIFYING_WORDS
    ):
        return flags
    return _FLAG_BITS["vague comment" if flags & _FLAG_BITS["comment"] else "vague"]


class _TreeBuilder(HTMLParser):
    """Appends a page's nodes to a list, recovering from unclosed and stray tags much as browsers do."""

    def __init__(self, nodes: list[Node]):
        super().__init__()
        self.nodes = nodes
        self.stack = [_OpenElement("#page", len(nodes), True, 0, False)]
        nodes.append(Node(len(nodes), 0, _TAG_FLAGS["#page"], 0, None))
        self.places: dict[str, list[int]] = defaultdict(list)
        self.run: list[str] = [" "]
        self.link_chars = 0

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].unrendered:
            self.run.append(data)
            self.link_chars += len(data) if self.places["a"] else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        flags = _TAG_FLAGS.get(tag, 0)
        if is_block := flags != 0:
            self.end_run(" ")
            self._close_from(self._innermost(("p",)))
        if tag in IMPLIED_END_TAGS:
            close_index, scope_index = map(self._innermost, IMPLIED_END_TAGS[tag])
            self._close_from(close_index if close_index > scope_index else 0)
        if tag in VOID:
            self.run.append(" " if tag == "br" else "")
            return
        top, label = self.stack[-1], None
        unrendered = top.unrendered or tag in UNRENDERED_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                for token in (value or "").split():
                    flags |= _get_hint_flags(token, name == "id")
            elif name == "hidden" or (
                name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                unrendered = unrendered or tag not in ("html", "body")
            elif name == LABEL_ATTRIBUTE:
                label = value != "false"
        owns_node = (
            is_block
            or (flags & _BOILERPLATE_MASK != 0 and tag not in PHRASING_TAGS)
            or label is not None
        )
        if owns_node:
            self.end_run("")
            self._add(flags, label)
        node_id = len(self.nodes) - 1 if owns_node else top.node
        stack_index = len(self.stack)
        self.places[tag].append(stack_index)
        last_block = stack_index if is_block else top.last_block
        self.stack.append(_OpenElement(tag, node_id, owns_node, last_block, unrendered))

    def handle_endtag(self, tag: str) -> None:
        if tag in _TAG_FLAGS:
            self.end_run(" ")
        stack_index = self._innermost((tag,))
        if (
            tag in _TAG_FLAGS
            or self.stack[stack_index].unrendered
            or stack_index > self.stack[-1].last_block
        ):
            self._close_from(stack_index)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may fail on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, dropping any tag or comment truncated by the end of input as browsers do."""
        if _INCOMPLETE_MARKUP_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self.end_run("")

    def end_run(self, separator: str) -> None:
        """Flush the buffered text into a node. ``separator`` is prepended to the text that follows."""
        text = "".join(self.run)
        if text.strip():
            self._add(_TAG_FLAGS["#text"], None, text, self.link_chars)
        elif text:
            separator = " "
        self.run, self.link_chars = [separator], 0

    def _add(
        self, flags: int, label: bool | None, text: str = "", link_chars: int = 0
    ) -> None:
        parent_id = self.stack[-1].node
        parent = self.nodes[parent_id]
        label = parent.label if label is None else label
        ancestor_flags = parent.marks | parent.marks_above
        self.nodes.append(
            Node(
                parent_id,
                parent.depth + 1,
                flags,
                ancestor_flags,
                label,
                text,
                link_chars,
            )
        )

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max([self.places[tag][-1] if self.places[tag] else 0 for tag in tags])

    def _close_from(self, stack_index: int) -> None:
        while 0 < stack_index < len(self.stack):
            if self.stack[-1].owns_node:
                self.end_run("")
            self.places[self.stack.pop().tag].pop()


class PageBatch:
    """The nodes of several pages in one list. A page's root is its own parent."""

    def __init__(self, documents: Iterable[str]):
        self.nodes: list[Node] = []
        roots = []
        for html in documents:
            roots.append(len(self.nodes))
            builder = _TreeBuilder(self.nodes)
            builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
            builder.close()
        self.bounds = np.array([*roots, len(self.nodes)])
        *int_fields, self.labels, self.texts, link_chars = zip(*self.nodes)
        self.parent, self.depth, self.marks, self.marks_above = map(
            np.array, int_fields
        )
        self.link_chars = np.array(link_chars)
        self.chars = np.array([len(text.strip()) for text in self.texts])
        self.root = np.repeat(roots, np.diff(self.bounds))
        ends = list(range(1, len(self.nodes) + 1))
        parents = int_fields[0]
        for node_id in reversed(range(len(ends))):
            ends[parents[node_id]] = max(ends[parents[node_id]], ends[node_id])
        self.end = np.array(ends)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while (ancestors[ancestors] != ancestors).any():
            ancestors = ancestors[ancestors]
        return ancestors

    def nearest_named(self, bitmask: int) -> np.ndarray:
        """Return each node's nearest ancestor-or-self with a flag in ``bitmask``, else its root.

        Page wrappers are ignored: the body, and any container that holds most of the text along
        with the title or the only article.
        """
        chars = self.below(self.chars)
        articles = self.below(self.marks & _FLAG_BITS["<content>"] != 0)
        has_title_or_article = self.below(self.marks & _FLAG_BITS["<title>"]) > 0
        has_title_or_article |= (articles > 0) & (articles == articles[self.root])
        is_wrapper = (self.marks & _FLAG_BITS["<page>"] != 0) | (
            has_title_or_article & (2 * chars > chars[self.root])
        )
        return self.nearest((self.marks & bitmask != 0) & ~is_wrapper)

    def features(self) -> np.ndarray:
        """Build one feature row per node: subtree density, tag and hint flags, depth and siblings."""
        node_ids = np.arange(len(self.nodes))
        parent = self.parent
        root = self.root

        def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return numerator / np.maximum(denominator, 1)

        def has_flag(bitmask: int, flags: np.ndarray = self.marks) -> np.ndarray:
            return flags & bitmask != 0

        chars = self.below(self.chars)
        text_nodes = self.below(self.chars > 0)
        link_density = ratio(self.below(self.link_chars), chars)
        punctuation = self.below(
            np.array([text.count(".") + text.count(",") for text in self.texts])
        )
        non_link_chars = self.below(np.maximum(self.chars - self.link_chars, 0))
        paragraph_chars = self.below(
            self.chars * has_flag(_FLAG_BITS["<paragraph>"], self.marks_above)
        )
        content_depth = self.depth[self.nearest(has_flag(_CONTENT_MASK))]
        boilerplate_depth = self.depth[self.nearest_named(_BOILERPLATE_MASK)]
        ambiguous_ancestor = self.nearest_named(_AMBIGUOUS_MASK)
        content_chars = self.below(self.chars * (content_depth > boilerplate_depth))
        titles = self.below(has_flag(_FLAG_BITS["<title>"]))
        chars_before = lengths_to_offsets(self.chars)
        titles_before = lengths_to_offsets(has_flag(_FLAG_BITS["<title>"]))
        title_ancestor = self.nearest(titles > 0)
        child_counts = np.bincount(parent, minlength=len(node_ids))
        next_node = np.minimum(self.end, node_ids[-1])
        has_next_sibling = (self.end < self.end[parent]).astype(int)
        prev_sibling_chars = np.bincount(
            next_node, chars * has_next_sibling, len(node_ids)
        )
        sibling_group = np.unique(
            parent << len(_FLAG_NAMES) | self.marks, return_inverse=True
        )[1]
        sibling_group_ratio = ratio(
            np.bincount(sibling_group, non_link_chars)[sibling_group],
            non_link_chars[root],
        )
        density = [
            chars,
            ratio(chars, self.end - node_ids),
            ratio(chars, text_nodes),
            text_nodes,
            link_density,
        ]
        density += [
            ratio(punctuation, chars),
            ratio(paragraph_chars, chars),
            ratio(non_link_chars, non_link_chars[root]),
        ]
        starts_with_heading = has_flag(_FLAG_BITS["<heading>"]) | np.roll(
            has_flag(_FLAG_BITS["<heading>"]), -1
        )
        containers = self.below(has_flag(_FLAG_BITS["<box>"] | _FLAG_BITS["<content>"]))
        ancestor_features = [
            link_density,
            chars,
            ratio(paragraph_chars, chars),
            starts_with_heading,
            containers,
            has_flag(_FLAG_BITS["vague"]),
        ]
        ancestor_features.append(content_depth > 0)
        columns = [
            *density,
            *(
                np.where(ambiguous_ancestor == root, -1, values[ambiguous_ancestor])
                for values in ancestor_features
            ),
            *(values[parent] for values in density),
            *(
                values[parent[parent]]
                for values in (
                    link_density,
                    ratio(non_link_chars, non_link_chars[root]),
                    titles,
                )
            ),
            *(has_flag(bit) for bit in _FLAG_BITS.values()),
            *(
                has_flag(_FLAG_BITS[name], self.marks_above)
                for name in ("<content>", "<header>", "header")
            ),
            has_flag(_FLAG_BITS["<title>"], self.marks_above),
            np.where(boilerplate_depth > 0, self.depth - boilerplate_depth, 99),
            np.sign(content_depth - boilerplate_depth),
            ratio(content_chars, chars),
            content_chars[root] > 0,
            titles,
            titles_before[:-1] - titles_before[root],
            self.depth - self.depth[title_ancestor],
            ratio(non_link_chars, non_link_chars[root])[title_ancestor],
            ratio(chars_before[:-1] - chars_before[root], chars[root]),
            self.depth,
            child_counts[parent],
            ratio(chars, chars[parent]),
            sibling_group_ratio,
            sibling_group_ratio[parent],
            has_flag(_FLAG_BITS["<paragraph>"])[parent],
            prev_sibling_chars,
            chars[next_node] * has_next_sibling,
        ]
        return np.column_stack(columns).astype(np.float32)

    def targets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the nodes usable for training and the nodes that contain main content.

        Pages without label attributes are labelled from their tags alone: main content is text
        inside an ``article`` or ``main`` element and outside any form or other boilerplate tag.
        Such text is excluded from training if attribute hints suggest it may be boilerplate, so no
        label depends on a class, id or role.
        """
        has_label = np.array([label is not None for label in self.labels])
        is_annotated = self.below(has_label)[self.root] > 0
        in_content = self.marks_above & _FLAG_BITS["<content>"] != 0
        in_content &= self.nearest_named(_BOILERPLATE_TAG_MASK) == self.root
        is_ambiguous = (
            ~is_annotated
            & in_content
            & (self.nearest_named(_BOILERPLATE_MASK | _AMBIGUOUS_MASK) != self.root)
        )
        is_main = np.where(
            is_annotated,
            [bool(label) for label in self.labels],
            in_content & ~is_ambiguous,
        )
        contains_main = self.below(is_main * self.chars) > 0
        has_known_target = (self.below(self.chars) > 0) & (
            contains_main | (self.below(is_ambiguous * self.chars) == 0)
        )
        return (
            is_annotated | contains_main[self.root]
        ) & has_known_target, contains_main
