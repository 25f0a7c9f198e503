"""Lenient single-pass HTML parser that extracts text blocks and subtree hashes."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Zones inferred from markup, from least likely (boilerplate) to most likely to be main content.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

_MARKUP_PATTERN = re.compile(
    r"<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_ZONE_ATTRIBUTE_PATTERN = re.compile(
    "class|id|role|itemprop|style|hidden", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Tags grouped by HTML parsing behavior.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_BLOCK_TAGS = set(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that indicate boilerplate or main content.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe toolbar""".split()
)
_MAIN_CONTENT_NAMES = set(
    """article article-body article-content articlebody content entry-content main main-content
    post post-body post-content story""".split()
)
# Modifier names like "has-sidebar" and "tag-cookies" do not describe the element itself.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


class TextBlock(NamedTuple):
    """A contiguous run of text, its zone, and whether it consists only of link text."""

    text: str
    zone: int
    only_links: bool


class Subtree(NamedTuple):
    """A block-level element, with a 63-bit hash of its tags and text and its range of text blocks."""

    digest: int
    zone: int
    blocks: range


def parse_outline(html: str) -> tuple[list[TextBlock], list[Subtree]]:
    """Return a page's text blocks in document order, and the subtrees that contain any.

    Hashes exclude attributes and inline tags, so a menu hashes the same whichever item is
    highlighted. Missing and unmatched end tags are tolerated, and nesting depth is unlimited.
    """
    parser, pos = _OutlineParser(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            parser.text(html[pos : markup.start()])
        pos = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag not in _SKIPPED_TAG_END_PATTERNS:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _SKIPPED_TAG_END_PATTERNS[tag].search(html, pos).start()
    parser.text(html[pos:])
    parser.finish()
    return parser.blocks, parser.subtrees


@dataclass
class _Element:
    tag: str
    zone: int
    first_block: int
    # Stack index of the nearest content element (self or ancestor) with no boilerplate in between.
    content_at: int | None = None
    contents: list[str] = field(default_factory=list)


class _OutlineParser:
    """Maintains the stack of open elements. Inline ones are tracked only if they change the zone."""

    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self.subtrees: list[Subtree] = []
        self._stack = [_Element("", UNMARKED, 0)]
        self._open = Counter()
        self._pending: list[str] = []
        self._in_link = self._has_plain_text = False

    def text(self, raw_text: str) -> None:
        element = self._stack[-1]
        if element.zone != FURNITURE or element.tag in _BLOCK_TAGS:
            self._pending.append(_decode_entities(raw_text))
            self._has_plain_text |= not self._in_link and bool(
                raw_text.strip(" \t\r\n|")
            )

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
            while tag != "br" and self._stack[-1].tag in _IMPLIED_END_TAGS.get(
                tag, {"p"}
            ):
                self._close()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS
        ):
            return
        parent = self._stack[-1]
        if tag == "h1" and parent.zone == FURNITURE and parent.content_at:
            self._rescue(parent.content_at)
        own_zone = _classify_element_zone(
            tag, attributes, in_content=bool(parent.content_at)
        )
        is_boilerplate = (
            own_zone == FURNITURE or parent.zone == FURNITURE and tag != "main"
        )
        zone = FURNITURE if is_boilerplate else max(own_zone, parent.zone)
        if tag in _BLOCK_TAGS or zone != parent.zone or self._open[tag]:
            content_index = {FURNITURE: None, UNMARKED: parent.content_at}.get(
                own_zone, len(self._stack)
            )
            self._stack.append(_Element(tag, zone, len(self.blocks), content_index))
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
        if tag in _BLOCK_TAGS or tag == "a":
            self._in_link = False
        if num_open := self._open[tag]:
            while self._open[tag] == num_open:
                self._close()

    def finish(self) -> None:
        self._flush()
        while len(self._stack) > 1:
            self._close()

    def _rescue(self, content_index: int) -> None:
        """Reclassify the open elements from `content_index` onward as content.

        Some sites wrap the whole page in a form, or in an element named after its sidebar. For that
        reason, neither `main` nor content containing an `h1` inherits the boilerplate zone.
        """
        zone = ARTICLE if self._stack[content_index].tag == "article" else MAIN
        for element in self._stack[content_index:]:
            element.zone = zone

    def _flush(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self.blocks.append(
                TextBlock(text, self._stack[-1].zone, not self._has_plain_text)
            )
            self._stack[-1].contents.append(text)
        self._pending, self._has_plain_text = [], False

    def _close(self) -> None:
        if self._stack[-1].tag in _BLOCK_TAGS:
            self._flush()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element.contents:
            content = "\n".join([element.tag, *element.contents])
            digest = xxh3_64_intdigest(content.encode(errors="replace")) >> 1
            block_range = range(element.first_block, len(self.blocks))
            self.subtrees.append(Subtree(digest, element.zone, block_range))
            self._stack[-1].contents.append(f"\t{digest}")


def _decode_entities(raw_text: str) -> str:
    """Decode HTML entities, treating numeric references too long to parse as out of range."""
    return (
        unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", raw_text))
        if "&" in raw_text
        else raw_text
    )


def _classify_element_zone(tag: str, attributes: str, in_content: bool) -> int:
    """Classify an element by its own tag and attributes. A header inside content is part of it."""
    names, keywords, is_hidden = set(), set(), False
    if attributes and _ZONE_ATTRIBUTE_PATTERN.search(attributes):
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        raw_names = " ".join(
            values.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        own_names = " ".join(
            name
            for name in raw_names.split()
            if not name.startswith(_MODIFIER_PREFIXES)
        )
        names = set(own_names.lower().split())
        keywords = {w.lower() for w in _NAME_PART_PATTERN.findall(own_names)}
        is_hidden = "hidden" in values or bool(
            _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
        )
    if tag == "main" and not is_hidden:
        return MAIN
    is_banner = not in_content and (tag == "header" or "header" in keywords)
    if (
        is_hidden
        or is_banner
        or tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
    ):
        return FURNITURE
    if tag == "article":
        return ARTICLE
    return MAIN if tag in _BLOCK_TAGS and names & _MAIN_CONTENT_NAMES else UNMARKED
