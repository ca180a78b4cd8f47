"""Main-text extraction with a tree-structured graphical model over the DOM.

Each node has one of three states: frame (wraps the article), content or boilerplate. Node features
score each state, and parent-child potentials couple adjacent nodes, so a short line inside an
article is kept while a long reader comment is dropped with its section. A text node is kept if its
marginal probability of being content exceeds 0.5. All features are language-independent.
"""

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tailrace.llm.dom import TEXT, Node, parse_page
from tailrace.llm.sampling import bounded_sample
from tailrace.llm.texts import iter_text_slices
from tailrace.llm.tree_crf import (
    TreeModel,
    Forest,
    fit_tree_model,
    compute_marginals,
    concat_forests,
)
from tailrace.session import checkpointed

FRAME, CONTENT, BOILERPLATE = STATES = range(3)
MAX_TRAINING_PAGES = 2000
MAX_MARKED_PAGES = 500

# Common keywords in class names, ids and roles, grouped by the page section they indicate.
NAME_HINTS = {
    "article": "article body content entry main post story text",
    "header": "head header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination tags",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies disclaimer gdpr hidden modal notice overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement banner promo sponsor sponsored",
    "form": "login newsletter search share sharing signup social subscribe",
    "comments": "comment comments discussion disqus feedback replies reply responses thread",
    "footer": "colophon contentinfo copyright foot footer legal",
}

_WORD_TO_HINT = {
    word: hint for hint, words in NAME_HINTS.items() for word in words.split()
}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as `has-sidebar` describe the surrounding page rather than the element itself.
_STATE_NAME_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
_BOILERPLATE_TAGS = ("aside", "dialog", "footer", "form", "nav")
_NUM_HASH_FEATURES = 2**15
_LABELLED_SCHEMA = ", ".join(
    f"{name} ARRAY<LONG>" for name in (*Forest._fields, "states")
)


def fit_content_model(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeModel:
    """Fit the content model on a hash-based sample of at most `max_pages` pages.

    `labelled_df` holds each page's `html` and its main `text`, one block per line. Rows where either
    is null are ignored. Raises `ValueError` if no rows remain.
    """
    sample_df = bounded_sample(
        labelled_df.select("html", "text").dropna(), max_pages, "html", "text"
    )
    pages = sample_df.mapInArrow(_label_pages, _LABELLED_SCHEMA).toArrow()
    if not len(pages):
        raise ValueError("There is no labelled page to learn from")
    *forest_columns, states = (column.to_numpy() for column in pages.columns)
    forest = concat_forests([Forest(*page) for page in zip(*forest_columns)])
    return fit_tree_model(
        forest, np.concatenate(states), (_NUM_HASH_FEATURES, len(STATES))
    )


def label_pages_from_markup(
    pages_df: DataFrame, max_pages: int = MAX_MARKED_PAGES, html_column: str = "html"
) -> DataFrame:
    """Build weakly labelled training data from sampled pages with exactly one `<article>`."""

    def extract_labels(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article_text(parse_page(html)) for html in pages.to_pylist()],
            pa.string(),
        )

    html_df = pages_df.select(make_valid_utf8(pages_df[html_column]).alias("html"))
    sample_df = bounded_sample(html_df, max_pages, "html").dropna()
    return checkpointed(
        sample_df.withColumn("text", arrow_udf(extract_labels, "STRING")("html"))
    ).dropna()


def main_text(html: Column | str, model: TreeModel) -> Column:
    """Return all content blocks of a page in order, joined by a space, or an empty string if none.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    """

    def extract(pages: pa.Array) -> pa.Array:
        texts = [
            text
            for chunk in iter_text_slices(pages)
            for text in _extract_main_texts(chunk, model)
        ]
        return pa.array(texts, pa.string())

    return arrow_udf(extract, "STRING")(html)


def extract_main_text(
    pages_df: DataFrame, model: TreeModel, html_column: str = "html"
) -> DataFrame:
    """Replace the HTML column with its `main_text` as `text`, in one pass without a shuffle.

    All rows and other columns are preserved, including long, malformed and duplicate pages. Null or
    empty HTML produces an empty string. An existing `text` column is overwritten.
    """
    return pages_df.withColumn("text", main_text(pages_df[html_column], model)).drop(
        pages_df[html_column]
    )


def featurise_page(nodes: list[Node]) -> Forest:
    """Convert a parsed page to a `Forest` with hashed features for each node."""
    depths = [0] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        depths[index] = depths[node.parent] + 1
    node_features = list(map(_PageOutline(nodes).features, range(len(nodes))))
    node_indices = np.repeat(
        np.arange(len(nodes)), [len(names) for names in node_features]
    )
    hashes = np.array(
        [zlib.crc32(name.encode()) for names in node_features for name in names]
    )
    parents = np.array([node.parent for node in nodes])
    return Forest(parents, np.array(depths), node_indices, hashes % _NUM_HASH_FEATURES)


def _subtree_sums(nodes: list[Node], values: list[int]) -> list[int]:
    for index in range(len(nodes) - 1, 0, -1):
        values[nodes[index].parent] += values[index]
    return values


class _PageOutline:
    """Subtree statistics for each node, and its position relative to two article candidates.

    One candidate is the element that directly contains the most prose. The other is the lowest
    common ancestor of the longest `<h1>` and the text node that follows it.
    """

    def __init__(self, nodes: list[Node]):
        self._nodes = nodes
        self._spans = _subtree_sums(nodes, [1] * len(nodes))
        self._chars = _subtree_sums(nodes, [len(node.text) for node in nodes])
        self._linked = _subtree_sums(nodes, [node.link_chars for node in nodes])
        self._landmarks = _subtree_sums(
            nodes, [node.tag in ("article", "main") for node in nodes]
        )
        self._runs = [index for index, node in enumerate(nodes) if node.tag == TEXT]
        self._children = Counter((node.parent, node.tag) for node in nodes)
        self._prose = Counter()
        for text_index in self._runs:
            parent = nodes[text_index].parent
            container = nodes[parent].parent if nodes[parent].tag == "p" else parent
            self._prose[container] += self._unlinked(text_index)
        self._richest = max(self._prose, key=self._prose.get, default=None)
        self._titled = self._around_title()

    def features(self, index: int) -> list[str]:
        """Return a node's tag, name-hint, content and position features."""
        node = self._nodes[index]
        size = self._chars[index]
        kind = node.tag if node.tag in (TEXT, "p", "li") else "box"
        features = [
            node.tag,
            f"{kind} size {min(size.bit_length() // 2, 5)}",
            f"{kind} links {min(-(-4 * self._linked[index] // max(size, 1)), 4)}",
            *_extract_hints(node.names),
        ]
        if kind == "box":
            positions = self._place(index, self._richest), self._place(
                index, self._titled
            )
            features += [
                f"{node.tag} in {self._nodes[max(node.parent, 0)].tag}",
                f"{node.tag} one of {min(self._children[node.parent, node.tag], 3)}",
                f"opens with {self._opening(index)} {self._children[index, 'p'] > 0}",
                f"landmark {self._landmarks[index] > 0} of {self._landmarks[0] > 0}",
                f"richest {positions[0]}",
                f"titled {positions[1]}",
                f"richest and titled {positions[0]} {positions[1]}",
                f"prose {min(self._prose[index].bit_length() // 3, 3)}",
                f"share {3 * size // (self._chars[0] + 1)}",
            ]
        return features

    def _unlinked(self, index: int) -> int:
        return max(self._chars[index] - self._linked[index], 0)

    def _holds(self, ancestor: int, descendant: int) -> bool:
        return ancestor <= descendant < ancestor + self._spans[ancestor]

    def _place(self, index: int, candidate: int | None) -> str:
        if candidate is None or candidate == index:
            return "nowhere" if candidate is None else "at"
        if index < candidate:
            return "around" if self._holds(index, candidate) else "before"
        return "within" if self._holds(candidate, index) else "after"

    def _opening(self, index: int) -> str:
        """Return the tag enclosing the first text node in a subtree."""
        if not self._chars[index]:
            return "nothing"
        parent = self._nodes[self._runs[bisect_left(self._runs, index)]].parent
        return "own text" if parent == index else self._nodes[parent].tag

    def _around_title(self) -> int | None:
        titles = [index for index, node in enumerate(self._nodes) if node.tag == "h1"]
        ancestor = max(filter(self._unlinked, titles), key=self._unlinked, default=None)
        if ancestor is not None:
            next_run = bisect_left(self._runs, ancestor + self._spans[ancestor])
            while not self._holds(
                ancestor, self._runs[min(next_run, len(self._runs) - 1)]
            ):
                ancestor = self._nodes[ancestor].parent
        return ancestor


def _extract_hints(names: str) -> list[str]:
    """Extract page-section hints from an element's class names, id and role.

    The article hint is dropped when another hint is present, as in `comment-body` or `main-menu`.
    """
    if not names:
        return []
    words = (
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_STATE_NAME_PATTERN.sub("", names))
    )
    hints = {_WORD_TO_HINT[word] for word in words if word in _WORD_TO_HINT}
    return [f"named {hint}" for hint in sorted(hints - {"article"} or hints)]


def _extract_article_text(nodes: list[Node]) -> str | None:
    """Return the article text without marked boilerplate, or None unless there is exactly one."""
    in_article = [False]
    excluded = [False]
    article_count = 0
    for node in nodes[1:]:
        has_boilerplate_hint = bool(
            set(_extract_hints(node.names)) - {"named article", "named header"}
        )
        excluded.append(
            excluded[node.parent]
            or has_boilerplate_hint
            or node.tag in _BOILERPLATE_TAGS
        )
        in_article.append(
            not excluded[-1] and (in_article[node.parent] or node.tag == "article")
        )
        article_count += in_article[-1] and node.tag == "article"
    blocks = [node.text for node, keep in zip(nodes, in_article) if keep and node.text]
    return "\n".join(blocks) if article_count == 1 else None


def _label_nodes(nodes: list[Node], blocks: set[str]) -> list[int]:
    """Label nodes that contain a labelled block as content, and the rest as boilerplate.

    Ancestors of the lowest container holding all labelled blocks are relabelled as frame.
    """
    block_counts = _subtree_sums(
        nodes, [node.tag == TEXT and node.text in blocks for node in nodes]
    )
    states = [CONTENT if count else BOILERPLATE for count in block_counts]
    for node, count in zip(nodes[1:], block_counts[1:]):
        if count == block_counts[0] > 0 and node.tag not in (TEXT, "p"):
            states[node.parent] = FRAME
    return states


def _label_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for page in (page for batch in batches for page in batch.to_pylist()):
        nodes = parse_page(page["html"])
        states = _label_nodes(
            nodes, {" ".join(line.split()) for line in page["text"].split("\n")}
        )
        yield pa.RecordBatch.from_pylist(
            [featurise_page(nodes)._asdict() | {"states": states}]
        )


def _extract_main_texts(pages: list[bytes], model: TreeModel) -> Iterator[str]:
    parsed = [parse_page(page.decode(errors="replace")) for page in pages]
    marginals, _ = compute_marginals(
        concat_forests([featurise_page(nodes) for nodes in parsed]), model
    )
    is_content = iter((marginals[:, CONTENT] > 0.5).tolist())
    for nodes in parsed:
        yield " ".join(
            [node.text for node, keep in zip(nodes, is_content) if keep and node.text]
        )
