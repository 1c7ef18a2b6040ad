"""Parse an HTML page into text lines and their tag counts in a single pass of the standard library's parser.

Lines are split at block boundaries, since line breaks in the source are not significant. Text in elements marked as
boilerplate (menus, ads and so on) is treated as markup and produces an empty line.
"""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = _HEADING_TAGS | {"p", "pre", "blockquote"}
_REGION_TAGS = frozenset("article body center div main section td".split())
_BLOCK_TAGS = (PARAGRAPH_TAGS | _REGION_TAGS).union(
    "address aside br caption dd details dialog dl dt fieldset figcaption figure footer form header hgroup hr li menu "
    "nav ol summary table th tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe label menu nav noscript object script select style svg "
    "template textarea title video".split()
)

# Keywords in class, id or role attributes that indicate boilerplate, main content or a layout modifier.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_NAMES = frozenset("article body content entry main post story".split())
_LAYOUT_NAMES = frozenset("has layout no with".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_FEED_CHUNK_CHARS = 1 << 20


class Line(NamedTuple):
    """A text line. ``n_plain`` counts the characters outside links, and ``block`` is the innermost block's tag."""

    text: str
    n_plain: int
    n_tags: int
    block: str


class Region(NamedTuple):
    """A container element with its line range and nesting depth."""

    first: int
    stop: int
    depth: int
    tag: str
    classes: str

    @property
    def n_lines(self) -> int:
        return self.stop - self.first


class _Element(NamedTuple):
    tag: str
    block: str
    classes: str
    first_line: int
    depth: int
    hidden_by: str | None
    in_content: bool


def parse_page(html: str) -> tuple[list[Line], list[Region]]:
    """Return the lines in document order and the regions in closing order. The last region spans the whole page."""
    parser = _PageParser()
    for start in range(0, len(html), _FEED_CHUNK_CHARS):
        parser.feed(html[start : start + _FEED_CHUNK_CHARS])
    parser.close()
    return parser.lines, parser.regions


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.regions: list[Region] = []
        self._open = [_Element("", "", "", 0, 0, None, False)]
        self._n_open = Counter()
        self._parts = []
        self._n_plain = 0
        self._n_tags = 0
        self._has_hidden_text = self._has_article = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self._close("p")
        if tag == "a" or (
            tag in ("li", "dd", "dt", "td", "th") and self._open[-1].tag == tag
        ):
            self._close(tag)
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._n_open[tag] += 1
            self._has_article |= (
                tag in ("article", "h1") and not self._open[-1].hidden_by
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1].hidden_by:
            self._has_hidden_text |= not data.isspace()
        else:
            self._parts.append(data)
            self._n_plain += 0 if self._n_open["a"] else len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self.regions.append(Region(0, len(self.lines), 0, "", ""))

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        # Skip attributes that describe the text (headings, code inside <pre>) or the whole page (<html>, <body>).
        should_classify = (
            attrs
            and tag not in _HEADING_TAGS
            and tag not in ("html", "body")
            and not self._n_open["pre"]
        )
        category = _classify_by_attributes(attrs) if should_classify else None
        if tag == "main" or (
            tag == "article"
            and parent.hidden_by in ("form", "div")
            and not self._has_article
        ):
            # Some sites wrap the whole page in a form, or in an element that is named after its sidebar.
            hidden_by = None
        else:
            # Keep headers inside an article, since they contain its headline.
            is_boilerplate = (
                category == "other"
                or tag in _BOILERPLATE_TAGS
                or ("header" in (tag, category) and not parent.in_content)
            )
            hidden_by = parent.hidden_by or (tag if is_boilerplate else None)
        in_content = (
            parent.in_content or category == "content" or tag in ("article", "main")
        )
        block = tag if tag in _BLOCK_TAGS else parent.block
        depth = parent.depth + (tag in _REGION_TAGS)
        return _Element(
            tag,
            block,
            attrs.get("class") or "",
            len(self.lines),
            depth,
            hidden_by,
            in_content,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        n_remaining = max(self._n_open[tag] - 1, 0)
        while self._n_open[tag] > n_remaining:
            if self._parts and self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            closed_tag, _, classes, first_line, depth, hidden_by, _ = self._open.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag in _REGION_TAGS and not hidden_by:
                self.regions.append(
                    Region(first_line, len(self.lines), depth, closed_tag, classes)
                )

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text or self._has_hidden_text:
            self.lines.append(
                Line(text, self._n_plain, self._n_tags, self._open[-1].block)
            )
            self._n_tags = 0
        self._parts, self._n_plain, self._has_hidden_text = [], 0, False


def _classify_by_attributes(attrs: dict[str, str | None]) -> str | None:
    """Classify an element as ``content``, ``header`` or ``other`` (hidden or boilerplate), or None if unknown."""
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""):
        return "other"
    names = " ".join(
        attrs.get(attribute) or "" for attribute in ("class", "id", "role")
    ).split()
    word_sets = [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    ]
    if any(words and words <= _CONTENT_NAMES for words in word_sets):
        return "content"
    keywords = set().union(*(words for words in word_sets if not words & _LAYOUT_NAMES))
    return (
        "other"
        if keywords & _BOILERPLATE_NAMES
        else "header" if "header" in keywords else None
    )
