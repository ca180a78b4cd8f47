"""Parse an HTML page into a tree of block elements with text nodes as leaves.

Inline markup is flattened into the text nodes, and non-content elements such as scripts are
dropped. Missing and unmatched end tags are handled much as they are in browsers.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

ROOT, TEXT = "#root", "#text"

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAMING_ATTRIBUTES = ("aria-label", "class", "id", "itemprop", "role")
# Used to truncate long character references: Python rejects integers with thousands of digits,
# and eight digits already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Node:
    """An element with its identifying attribute values in `names`, or a text node with `text`."""

    tag: str
    parent: int
    names: str = ""
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order. The first is the root, whose parent is -1."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self):
        super().__init__()
        self.nodes = [Node(ROOT, -1)]
        self._open, self._open_tags = [0], Counter()
        self._run = []
        self._link_chars = 0
        self._in_link = False
        self._unread = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
        elif self._unread or tag in _SKIPPED_TAGS or tag in _RAW_TEXT_TAGS:
            self._unread.append(tag)
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, dict(attrs))
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in reversed(self._unread):
            while self._unread.pop() != tag:
                pass
        elif self._open_tags[tag]:
            self._unread.clear()
            self._in_link = False
            while self._close_block() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._run.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The base class raises on unrecognised sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_run()

    def _open_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        self._end_run()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            current_tag := self.nodes[self._open[-1]].tag
        ) == "p" or current_tag in tags_to_close:
            self._close_block()
        names = [
            attributes[name] or "" for name in _NAMING_ATTRIBUTES if name in attributes
        ]
        style = (attributes.get("style") or "").replace(" ", "")
        if "hidden" in attributes or "display:none" in style:
            names.append("hidden")
        self.nodes.append(Node(tag, self._open[-1], " ".join(names)))
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _close_block(self) -> str:
        self._end_run()
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self.nodes.append(Node(TEXT, self._open[-1], "", text, self._link_chars))
        self._run, self._link_chars = [], 0
