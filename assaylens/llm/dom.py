"""Parse possibly malformed HTML into a tree of block elements and text nodes."""

import itertools
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML element categories, based on how the standard renders them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_NAMING_ATTRIBUTES = "class", "role", "itemprop", "aria-label"
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

TEXT, INLINE = "#text", "#inline"
BLOCK_SEPARATOR = "\n\n"


@dataclass(slots=True)
class Node:
    """An element, with `names` and `ident` taken from its attributes, or a `TEXT` leaf.

    The root's `names` holds the page title. A leaf spans an entire `block` unless the block
    contains an `INLINE` node. Leaves also store their text with its original whitespace in
    `spaced`, and without link text in `unlinked`.
    """

    tag: str
    parent: int
    depth: int
    names: str = ""
    ident: str = ""
    text: str = ""
    spaced: str = ""
    unlinked: str = ""
    block: int = 0
    link_chars: int = 0
    n_links: int = 0


@dataclass(slots=True)
class _OpenElement:
    """An open element's target node and block, and whether its text is in a link or hidden."""

    tag: str
    node: int
    block_tag: str
    linked: bool
    silent: bool


@dataclass(slots=True)
class _TextRun:
    """The text buffered since the last node was opened or closed."""

    parts: list[str] = field(default_factory=list)
    unlinked: list[str] = field(default_factory=list)
    link_chars: int = 0
    n_links: int = 0
    ends_in_break: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self, keep_inline: Callable[[str], bool]):
        super().__init__(convert_charrefs=True)
        self.nodes, self._is_telling = [Node("#page", 0, 0)], keep_inline
        self._scopes, self._n_open = [
            _OpenElement("#page", 0, "#page", False, False)
        ], Counter()
        self._run, self._block = _TextRun(), 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._run.ends_in_break):
                self.end_run()
            elif tag == "br":
                self.handle_data(" ")
                self._run.ends_in_break = not self._scopes[-1].silent
            return
        attrs = dict(attributes)
        hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
        hides_text = tag in _NON_TEXT_TAGS or (hidden and tag not in ("html", "body"))
        # For custom elements, whose tags contain a hyphen, include the tag in the names.
        names = " ".join(
            filter(None, [tag * ("-" in tag), *map(attrs.get, _NAMING_ATTRIBUTES)])
        )
        element_id = attrs.get("id") or ""
        in_text = (
            tag not in _BLOCK_TAGS
            and tag not in ("html", "body")
            and not self._n_open["pre"]
        )
        inline = (
            in_text
            and bool(names or element_id)
            and self._is_telling(f"{names} {element_id}")
        )
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        elif not (hides_text or inline or tag == "a" or self._n_open[tag]):
            return
        elif tag == "a" == self._scopes[-1].tag:
            self._close_last()

        parent = self._scopes[-1]
        in_link = parent.linked or (tag == "a" and "href" in attrs)
        scope = _OpenElement(
            tag, parent.node, parent.block_tag, in_link, parent.silent or hides_text
        )
        if (inline or tag in _BLOCK_TAGS) and not scope.silent:
            self.end_run(ends_block=not inline)
            scope.node, scope.block_tag = len(self.nodes), (
                parent.block_tag if inline else tag
            )
            depth = self.nodes[parent.node].depth + 1
            self.nodes.append(
                Node(INLINE if inline else tag, parent.node, depth, names, element_id)
            )
        self._run.n_links += in_link and not parent.linked
        self._scopes.append(scope)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._close_last() != tag:
                pass
        elif tag == "p":
            self.end_run()

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.silent:
            self._run.parts.append(data)
            self._run.unlinked.append("" if scope.linked else data)
            self._run.link_chars += scope.linked and len(data.strip())
            self._run.ends_in_break &= data.isspace()
        elif scope.tag == "title" and not self.nodes[0].names:
            self.nodes[0].names = " ".join(data.split())

    def _close_implied(self, tag: str) -> None:
        tags_to_close = _CLOSED_BY.get(tag, ())
        while True:
            scope = self._scopes[-1]
            innermost = scope.tag if scope.silent else scope.block_tag
            if innermost != "p" and innermost not in tags_to_close:
                return
            self.handle_endtag(innermost)

    def _close_last(self) -> str:
        if self._scopes[-1].node != self._scopes[-2].node:
            self.end_run(ends_block=self._scopes[-1].tag in _BLOCK_TAGS)
        tag = self._scopes.pop().tag
        self._n_open[tag] -= 1
        return tag

    def end_run(self, ends_block: bool = True) -> None:
        """Flush the buffered text to a new leaf of the current element, unless it is blank."""
        run = self._run
        parent = self._scopes[-1].node
        raw_text = "".join(self._run.parts)
        if text := " ".join(raw_text.split()):
            leaf = Node(
                TEXT, parent, self.nodes[parent].depth + 1, text=text, spaced=raw_text
            )
            leaf.unlinked, leaf.block = "".join(run.unlinked).strip(), self._block
            leaf.link_chars, leaf.n_links = min(run.link_chars, len(text)), run.n_links
            self.nodes.append(leaf)
        if text or (ends_block and raw_text):
            self._run = _TextRun()
        self._block += ends_block


def joined_text(leaves: Iterable[Node]) -> str:
    """Concatenate the text of a page's given leaves, with `BLOCK_SEPARATOR` between blocks."""
    blocks = itertools.groupby(leaves, lambda leaf: leaf.block)
    raw_texts = ("".join(leaf.spaced for leaf in block) for _, block in blocks)
    return BLOCK_SEPARATOR.join(" ".join(text.split()) for text in raw_texts)


def parse_page(
    html: str, keep_inline: Callable[[str], bool] = lambda names: False
) -> list[Node]:
    """Parse HTML into a list of nodes in document order, starting with the page's root node.

    Character references are decoded, and whitespace, including a single line break, is collapsed to
    one space. Two consecutive line breaks end a block. Comments, scripts, styles, form controls and
    hidden elements are dropped. Inline markup is stripped unless `keep_inline` returns true for the
    element's names and id.
    """
    builder = _TreeBuilder(keep_inline)
    # Browsers treat a marked section as a comment, but HTMLParser may raise an error on it.
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html).replace("<![", "<! ["))
    # Don't flush an unterminated tag or comment at the end of the page as text.
    if not builder.rawdata.startswith("<"):
        builder.close()
    builder.end_run()
    return builder.nodes
