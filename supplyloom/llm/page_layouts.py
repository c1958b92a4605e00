"""Generate labelled synthetic training pages in a variety of layouts.

Self-labelled pages all use semantic markup. Synthetic pages also cover sites that identify page
sections only through attributes, or not at all. Some attributes are deliberately misleading:
article sections are named after their topic, and boilerplate may have unrecognized names.
"""

import random

from supplyloom.llm.dom import ATTRIBUTE_HINTS, LABEL_ATTRIBUTE

_SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "header": ("header",),
    "menu": ("nav",),
    "footer": ("footer",),
    "sidebar": ("aside",),
}
_BODY_TEMPLATES = [
    *["<body>{0}</body>"] * 4,
    *["<body><div>{0}</div></body>"] * 3,
    '<body class="has-{1}">{0}</body>',
    '<body><div class="with-{1}">{0}</div></body>',
    "<body><form><div>{0}</div></form></body>",
]
_HEADLINE_TEMPLATES = [
    *["<h1>{}</h1>"] * 4,
    "<header><h1>{}</h1></header>",
    "<h2>{}</h2>",
]


class SyntheticPage:
    """A random page of filler text. ``main_text`` is the expected extraction result for ``html``."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._markup = self._random.choice(
            ["semantic", "semantic", "named", "named", "bare"]
        )
        self._main: list[str] = []
        main_column = (
            self._maybe(0.3, self._menu)
            + self._article()
            + self._maybe(0.4, self._comments)
        )
        columns = [self._wrapped(main_column), self._maybe(0.6, self._sidebar)]
        self._random.shuffle(columns)
        parts = [
            self._maybe(0.3, self._notice),
            self._maybe(0.7, self._header),
            self._maybe(0.5, self._menu),
            self._maybe(0.4, self._advert),
            self._wrapped("".join(columns)),
            self._maybe(0.2, self._form),
            self._maybe(0.9, self._footer),
            self._maybe(0.2, self._notice),
        ]
        body = self._random.choice(_BODY_TEMPLATES).format(
            "".join(parts), self._hint("sidebar")
        )
        self.html = f"<html>{body}</html>"
        self.main_text = " ".join(self._main)

    def _maybe(self, probability: float, factory) -> str:
        return factory() if self._random.random() < probability else ""

    def _several(self, min_count: int, max_count: int, factory) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _hint(self, kind: str) -> str:
        return self._random.choice(ATTRIBUTE_HINTS[kind].split())

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        fillers = ["a", "of", "the", "word", "filler", "sentence", "pause,", "stop."]
        return " ".join(self._random.choices(fillers, k=count))

    def _line(self, min_words: int = 3, max_words: int = 40) -> str:
        template = self._random.choice(["<p>{}</p>", "<div>{}</div>", "{}"])
        return template.format(self._words(min_words, max_words))

    def _links(self) -> str:
        template = self._random.choice(["<li>{}</li>", "{} | "])
        max_words = self._random.choice([2, 9])
        links = self._several(
            1, 8, lambda: template.format(f"<a>{self._words(1, max_words)}</a>")
        )
        return f"<ul>{links}</ul>" if "li" in template else links

    def _part(self, kind: str, inner_html: str, named: bool = False) -> str:
        tag = self._random.choice(["div", "div", "section"])
        css_class = ""
        if self._markup == "semantic" and kind in _SEMANTIC_TAGS:
            tag = self._random.choice(_SEMANTIC_TAGS[kind])
        elif named or self._markup != "bare":
            css_class = self._hint(kind) + self._maybe(0.15, lambda: "-other")
        if kind == "content":
            css_class += self._maybe(0.3, lambda: f" category-{self._subject()}")
        label = "true" if kind == "content" else "false"
        return f'<{tag} class="{css_class}" {LABEL_ATTRIBUTE}="{label}">{inner_html}</{tag}>'

    def _subject(self) -> str:
        """Return a topic name that misleadingly contains a boilerplate keyword."""
        kind = self._random.choice(
            ["menu", "footer", "sidebar", "advert", "notice", "comment"]
        )
        return f"{self._hint(kind)}-matters"

    def _wrapped(self, inner_html: str) -> str:
        for _ in range(self._random.choice([0, 0, 1, 1, 2])):
            css_class = self._maybe(
                0.3 * (self._markup != "bare"), lambda: self._hint("content")
            )
            inner_html = f'<div class="{css_class}">{inner_html}</div>'
        return inner_html

    def _header(self) -> str:
        title_template = self._random.choice(
            ["<h1>{}</h1>", "<h1><a>{}</a></h1>", "<div>{}</div>", "{}"]
        )
        extra_html = self._maybe(0.3, self._line) + self._maybe(0.6, self._menu)
        return self._part(
            "header", title_template.format(self._words(1, 6)) + extra_html
        )

    def _footer(self) -> str:
        return self._part("footer", self._maybe(0.5, self._links) + self._line())

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _advert(self) -> str:
        return self._part(
            "advert", self._line() + self._maybe(0.3, self._links), named=True
        )

    def _notice(self) -> str:
        return self._part("notice", self._line(8, 60) + self._maybe(0.5, self._form))

    def _form(self) -> str:
        fields = (
            f"{self._maybe(0.5, self._line)}<label>{self._words(1, 4)}</label><input>"
        )
        return f'<form {LABEL_ATTRIBUTE}="false">{fields}<button>go</button></form>'

    def _sidebar(self) -> str:
        def build_widget() -> str:
            return f"<h3>{self._words(1, 4)}</h3>{self._links()}{self._maybe(0.4, self._line)}"

        return self._part(
            "sidebar", self._several(1, 2, build_widget) + self._maybe(0.3, self._line)
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            css_class = self._maybe(0.3, lambda: self._hint("content"))
            tag = self._random.choice(
                ["div", "li", *["article"] * (self._markup == "semantic")]
            )
            author = self._maybe(0.7, lambda: f"<a>{self._words(1, 2)}</a>")
            return f'<{tag}>{author}<div class="{css_class}">{self._line(4, 120)}</div></{tag}>'

        heading = self._maybe(0.7, lambda: f"<h3>{self._words(1, 3)}</h3>")
        return self._part("comment", heading + self._several(1, 6, build_comment))

    def _kept(self, template: str, min_words: int, max_words: int) -> str:
        self._main.append(self._words(min_words, max_words))
        max_links = self._random.choice([0, 0, 0, 1, 3])
        return template.format(
            self._main[-1].replace(" filler ", " <a>filler</a> ", max_links)
        )

    def _article(self) -> str:
        paragraph_template = self._random.choice(
            ["<p>{}</p>"] * 5 + ["<div>{}</div>", "{}<br><br>"]
        )

        def build_list(container_template: str, item_template: str) -> str:
            max_words = self._random.choice([1, 3, 20])
            return container_template.format(
                self._several(2, 4, lambda: self._kept(item_template, 1, max_words))
            )

        def build_section() -> str:
            heading = self._kept("<h2>{}</h2>", 1, 9)
            text = self._several(1, 3, lambda: self._kept(paragraph_template, 8, 200))
            return f'<section id="{self._subject()}">{heading}{text}</section>'

        block_weights = {
            lambda: self._kept(paragraph_template, 15, 200): 50,
            lambda: self._kept(paragraph_template, 1, 15): 12,
            lambda: self._kept("<h2>{}</h2>", 1, 9): 7,
            lambda: self._kept("<blockquote><p>{}</p></blockquote>", 5, 60): 3,
            lambda: build_list("<ul>{}</ul>", "<li>{}</li>"): 4,
            lambda: build_list("<table><tr>{}</tr></table>", "<td>{}</td>"): 2,
            lambda: self._kept(f'<h2 id="{self._subject()}">{{}}</h2>', 1, 9): 3,
            lambda: self._kept(f'<p id="{self._subject()}">{{}}</p>', 8, 200): 1,
            lambda: self._kept("<pre>{}</pre>", 2, 60): 1,
            lambda: self._kept(
                "<figure><figcaption>{}</figcaption></figure>", 2, 30
            ): 1,
            build_section: 4,
            self._advert: 3,
            self._sidebar: 1,
            self._form: 1,
        }
        title = self._maybe(
            0.9, lambda: self._kept(self._random.choice(_HEADLINE_TEMPLATES), 1, 14)
        )
        num_blocks = round(40 ** self._random.random())
        factories = self._random.choices(
            [*block_weights], [*block_weights.values()], k=num_blocks
        )
        body = self._wrapped("".join(factory() for factory in factories)) + self._maybe(
            0.2, self._menu
        )
        comments = self._maybe(0.15 * (self._markup != "bare"), self._comments)
        return self._part("content", title + body + comments)
