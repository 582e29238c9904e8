"""Single-pass, linear-time parser that flattens HTML, including malformed markup, into text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Tag categories for text extraction: block containers, block-level elements, void elements,
# raw text elements, and elements whose content is not part of the page text.
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup hr legend li menu ol p pre search summary table tbody tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inline tags used as ad slots, and the CSS classes that identify them.
AD_SLOT_TAGS = frozenset("ins span".split())
AD_SLOT_CLASSES = frozenset("ad ads adsbygoogle advert advertisement".split())

# Open elements that a start tag implicitly closes, innermost first. Any block tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(["p", *HEADINGS], tuple(sorted(HEADINGS))),
}

MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the page's blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = field(repr=False)
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """A text block with its link density (fraction of characters in links) and nearest enclosing element."""

    text: str
    n_words: int
    link_density: float
    element: Element


@dataclass(slots=True)
class _OpenTag:
    tag: str
    element: Element
    element_depth: int
    is_link: bool
    is_unseen: bool


class Page:
    """A parsed page, with ``blocks`` in document order and ``elements`` ordered parents first.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` counts as whitespace,
    and two in a row end a block. Scripts, styles, comments, controls, hidden elements and inline ad
    slots produce no text.
    """

    def __init__(self, html: str):
        root = Element("body", {}, None, 0)
        self.blocks: list[Block] = []
        self.elements = [root]
        self._open = [_OpenTag("body", root, 0, False, False)]
        self._depths = defaultdict(list)
        self._runs = []
        self._link_runs = []
        self._after_break = False

        position = 0
        while markup := MARKUP_PATTERN.search(html, position):
            if (start := markup.start()) > position:
                self._add_text(html[position:start])
            position = markup.end()
            closing, tag, raw_attributes = markup.groups("")
            if (tag := tag.lower()) in ("", "html", "head", "body"):
                continue
            if closing:
                self._end(tag)
            elif tag in RAW_TAGS and not raw_attributes.endswith("/"):
                position = RAW_END_TAG_PATTERNS[tag].search(html, position).start()
            else:
                self._start(tag, raw_attributes)
        self._add_text(html[position:])
        self._close_down_to(1)
        self._end_block()
        root.end = len(self.blocks)

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_unseen:
            text = _decode_entities(raw_text)
            self._runs.append(text)
            self._after_break = self._after_break and text.isspace()
            if self._open[-1].is_link:
                self._link_runs.append(text)

    def _end_block(self) -> None:
        if not self._runs:
            return
        if words := "".join(self._runs).split():
            text = " ".join(words)
            n_link_chars = sum(map(len, "".join(self._link_runs).split()))
            link_density = n_link_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, len(words), link_density, self._open[-1].element)
            )
        self._runs, self._link_runs, self._after_break = [], [], False

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._runs.append(" ")
            self._after_break = True
        elif tag == "a":
            self._end(tag)
        elif tag in BLOCK_TAGS:
            self._end_block()
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1].element.tag == implied_tag:
                    self._end(implied_tag)
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return

        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        parent, depth = self._open[-1], len(self._open)
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        is_ad = tag in AD_SLOT_TAGS and not AD_SLOT_CLASSES.isdisjoint(
            attributes.get("class", "").split()
        )
        is_unseen = (
            parent.is_unseen or tag in NON_TEXT_TAGS or is_ad or _is_hidden(attributes)
        )
        open_tag = _OpenTag(
            tag, parent.element, parent.element_depth, is_link, is_unseen
        )
        if tag in BLOCK_TAGS:
            open_tag.element = Element(
                tag, attributes, parent.element, len(self.blocks)
            )
            open_tag.element_depth = depth
            self.elements.append(open_tag.element)
        self._open.append(open_tag)
        self._depths[tag].append(depth)

    def _end(self, tag: str) -> None:
        """Close the innermost matching element. Inline end tags do not cross block boundaries."""
        innermost = self._open[-1]
        if tag in HEADINGS and innermost.element.tag in HEADINGS:
            tag = innermost.element.tag
        if tag in BLOCK_TAGS:
            self._end_block()
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if (
            tag in BLOCK_TAGS
            or tag == "a"
            or innermost.is_unseen
            or depth > innermost.element_depth
        ):
            self._close_down_to(depth)

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
                self._open[-1].element.end = len(self.blocks)
            self._depths[self._open.pop().tag].pop()


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    matches = ATTRIBUTE_PATTERN.findall(raw_attributes)
    attributes = {
        name.lower(): dquoted or squoted or unquoted
        for name, dquoted, squoted, unquoted in matches
    }
    if "role" in attributes:
        attributes["role"] = attributes["role"].lower()
    return attributes


def _decode_entities(raw_text: str) -> str:
    if "&" not in raw_text:
        return raw_text
    # Python rejects integers with thousands of digits. Keep eight, which already exceeds the max code point.
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw_text))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
