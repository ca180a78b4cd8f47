"""Synthetic labelled training pages: placeholder articles in randomly generated site layouts.

The content model uses structure and length features rather than words, so placeholder text trains
it as well as real prose. A layout marks its sections with semantic tags, descriptive class names,
both, or almost no hints, which prevents the model from overfitting to any single signal.
"""

import random
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tailrace.llm.extraction import NAME_HINTS

_SEMANTIC_TAGS = {
    "article": "article",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
}


def generate_labelled_pages(
    spark: SparkSession, count: int = 1500, first_seed: int = 0
) -> DataFrame:
    """Generate `count` pages, each with its `html` and main content `text` (one block per line)."""
    seeds_df = spark.range(first_seed, first_seed + count)
    return seeds_df.mapInArrow(_generate_page_batches, "html STRING, text STRING")


def _generate_page_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_SyntheticSite(seed).page() for seed in batch["id"].to_pylist()]
        )


class _SyntheticSite:
    """Page generator for a site with randomly chosen markup conventions."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._semantic = self._random.choice([0.0, 0.6, 1.0, 1.0])
        self._named = self._random.choice([0.0, 0.7, 1.0, 1.0])
        self._paragraph_words = self._random.choice([8, 25, 50, 80])
        self._blocks = []

    def page(self) -> dict[str, str]:
        """Generate a full HTML page and the text blocks of its article."""
        main_column = (
            self._some(0.25, self._menu, self._advert, self._notice) + self._article()
        )
        main_column += self._some(
            0.3, self._advert, self._sidebar, self._form, self._comments
        )
        if self._chance(0.5):
            tag = "main" if self._chance(self._semantic) else "div"
            main_column = self._part("article", main_column, tag)
        columns = [main_column, self._some(0.5, self._sidebar)]
        self._random.shuffle(columns)
        if self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        top = self._some(0.6, self._header, self._menu)
        top += self._some(0.4, self._notice, self._advert)
        bottom = self._some(0.2, self._comments, self._form, self._notice, self._advert)
        body = (
            top
            + self._wrapped("".join(columns))
            + bottom
            + self._some(0.9, self._footer)
        )
        if self._chance(0.08):
            self._blocks = []
            body = (
                self._some(0.5, self._menu)
                + self._prose()
                + self._some(0.5, self._footer)
            )
        return {
            "html": f"<body>{self._wrapped(body)}</body>",
            "text": "\n".join(self._blocks),
        }

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, median_words: int) -> str:
        count = max(round(median_words * self._random.lognormvariate(0, 0.7)), 1)
        return " ".join(f"{self._random.getrandbits(20):x}" for _ in range(count))

    def _wrapped(self, inner_html: str) -> str:
        return (
            self._wrapped(f"<div>{inner_html}</div>")
            if self._chance(0.3)
            else inner_html
        )

    def _part(self, kind: str, inner_html: str, tag: str | None = None) -> str:
        use_semantic_tag = kind in _SEMANTIC_TAGS and self._chance(self._semantic)
        generic_tag = "section" if self._chance(0.2 * self._semantic) else "div"
        tag = tag or (_SEMANTIC_TAGS[kind] if use_semantic_tag else generic_tag)
        use_class_hint = self._chance(self._named * (0.4 if use_semantic_tag else 1))
        class_name = (
            self._random.choice(NAME_HINTS[kind].split()) if use_class_hint else "box"
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _link(self, median_words: int = 1) -> str:
        return f'<a href="/">{self._words(median_words)}</a> '

    def _links(self, median_words: int = 1) -> str:
        if self._chance(0.3):
            return self._several(2, 7, lambda: self._link(median_words))
        return f"<ul>{self._several(2, 7, lambda: f'<li>{self._link(median_words)}</li>')}</ul>"

    def _blurb(self, median_words: int = 12) -> str:
        text = f"{self._words(median_words)} {self._some(0.3, self._link)}"
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _caption(self) -> str:
        tag = self._random.choice(["h2", "h3", "h4", "div"])
        return f"<{tag}>{self._words(2)}</{tag}>"

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "div", "p"])
        brand = (
            f"<{tag}>{self._link(2) if self._chance(0.6) else self._words(2)}</{tag}>"
        )
        return self._part(
            "header", brand + self._some(0.4, self._blurb, self._menu, self._form)
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._several(1, 2, self._blurb) + self._some(0.4, self._links)
        )

    def _notice(self) -> str:
        if self._named == 1 and self._chance(0.3):
            return self._part(
                self._random.choice(["notice", "advert"]), self._words(20), "p"
            )
        return self._part("notice", self._blurb(25))

    def _advert(self) -> str:
        return self._part(
            "advert", self._link(6) if self._chance(0.3) else self._blurb(15)
        )

    def _form(self) -> str:
        return self._part(
            "form", self._some(0.4, self._caption) + self._blurb(10), "form"
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            inner_html = self._links(5) if self._chance(0.6) else self._blurb(40)
            return self._wrapped(self._some(0.7, self._caption) + inner_html)

        inner_html = (
            self._blurb(25) if self._chance(0.2) else self._several(1, 3, build_widget)
        )
        return self._part("sidebar", inner_html)

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        median_words = self._random.choice([10, 30, 70])

        def build_comment() -> str:
            author = (
                f"<div>{self._link() if self._chance(0.5) else self._words(2)}</div>"
            )
            text = self._several(1, 2, lambda: f"<p>{self._words(median_words)}</p>")
            return self._part(
                "comments", (author if self._chance(0.7) else "") + text, tag
            )

        if self._named == 1 and self._chance(0.3):
            return self._part(
                "comments", self._several(1, 6, lambda: self._blurb(median_words))
            )
        return self._part(
            "comments",
            self._some(0.7, self._caption) + self._several(1, 5, build_comment),
        )

    def _block(self, tag: str, median_words: int, link_probability: float = 0.0) -> str:
        text = self._words(median_words)
        link_text = self._words(3) if self._chance(link_probability) else ""
        self._blocks.append(f"{text} {link_text}")
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def _passage(self, paragraph_tag: str) -> str:
        kind = self._random.choices(
            ["p", "heading", "list", "quote", "table"], [22, 3, 2, 2, 1]
        )[0]
        if kind == "heading":
            return self._block(self._random.choice(["h2", "h3", "h4", "pre"]), 5)
        if kind == "list":
            outer, inner = self._random.choice(
                [("ul", "li"), ("ol", "li"), ("dl", "dd")]
            )
            return f"<{outer}>{self._several(2, 4, lambda: self._block(inner, 8, 0.1))}</{outer}>"
        if kind == "quote":
            outer, inner = self._random.choice(
                [("blockquote", "p"), ("figure", "figcaption")]
            )
            return f"<{outer}>{self._block(inner if self._chance(0.6) else 'i', 20)}</{outer}>"
        if kind == "table":
            rows = (
                self._several(2, 3, partial(self._block, tag, 3))
                for tag in ("th", "td")
            )
            return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"
        return self._block(
            paragraph_tag, 2 if self._chance(0.1) else self._paragraph_words, 0.2
        )

    def _prose(self) -> str:
        tag = "div" if self._chance(0.08) else "p"
        passages = [self._block(tag, self._paragraph_words)]
        for _ in range(self._random.choice([0, 1, 2, 4, 6, 12])):
            passages.append(self._passage(tag))
            if self._named == 1:
                passages.append(
                    self._some(0.05, self._advert, self._notice, self._sidebar)
                )
            if self._semantic == 1:
                passages.append(self._some(0.05, self._form, self._sidebar))
        if len(passages) > 3 and self._chance(0.2):
            outer = self._random.choice(["section", "div"])
            halves = passages[: len(passages) // 2], passages[len(passages) // 2 :]
            return "".join(f"<{outer}>{''.join(half)}</{outer}>" for half in halves)
        return "".join(passages)

    def _article(self) -> str:
        title = self._some(
            0.9, lambda: self._block("h1" if self._chance(0.85) else "h2", 7)
        )
        if title and self._chance(0.15):
            title = self._part("header", title)
        prose = self._prose()
        body = self._part("article", prose, "div") if self._chance(0.3) else prose
        boilerplate = self._some(
            0.12, self._menu, self._form, self._footer, self._comments
        )
        return self._part("article", title + body + boilerplate)
