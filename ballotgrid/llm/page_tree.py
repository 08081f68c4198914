"""Parse an HTML page into a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that contain body text, followed by all block-level elements.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption caption address summary hgroup".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    """article aside center details dialog div fieldset footer form header hr legend main menu nav search section
    table tbody td tfoot th thead tr""".split()
)
# Elements whose content is not page text, void elements (no end tag), and ignored tags such as inline formatting.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "b big body code em font head html i nobr s small strike strong tt u".split()
)
# Open blocks that each start tag implicitly closes when their end tag is omitted, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A block element, or a text node if `tag` is empty. `names` holds the class, id, role and itemprop values."""

    parent: int
    depth: int
    tag: str = ""
    names: str = ""
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Return the nodes in document order, starting with the root. Accepts any string, including malformed HTML."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_text()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An open element, the index of the block that owns its text, and whether that text is skipped or in a link."""

    tag: str
    block: int
    unread: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(parent=-1, depth=0, tag="body")]
        self._open = [_OpenElement("", 0, unread=False, linked=False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IGNORED_TAGS:
            return
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self.nodes[self._open[-1].block].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        elif tag == "a" and self._open_tags["a"]:
            self._close("a")
        elif tag == "br":
            self.handle_data(" ")

        _, block, skip_text, in_link = self._open[-1]
        if tag in _BLOCK_TAGS and not skip_text:
            self.end_text()
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            names = " ".join(
                attributes[name]
                for name in ("class", "id", "role", "itemprop")
                if name in attributes
            )
            self.nodes.append(Node(block, self.nodes[block].depth + 1, tag, names))
            block = len(self.nodes) - 1
        skip_text = (
            skip_text
            or tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        self._open.append(
            _OpenElement(
                tag, block, skip_text, in_link or (tag == "a" and "href" in attributes)
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag == "p":
            self.end_text()

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * current.linked

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_text(self) -> None:
        """Flush any text buffered since the last block boundary into a leaf node."""
        if text := " ".join("".join(self._pieces).split()):
            block = self._open[-1].block
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    block, self.nodes[block].depth + 1, text=text, link_chars=link_chars
                )
            )
        self._pieces, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unread:
                self.end_text()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
