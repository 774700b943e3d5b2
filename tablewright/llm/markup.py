"""Extract text blocks and their markup metadata from HTML pages. Malformed HTML is parsed on a best-effort basis."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Regions declared by the markup, from least to most likely to be article content. FURNITURE marks boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# Elements that neither begin nor end a block of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINERS = frozenset("article center div main section td".split())
_HEADINGS = {f"h{level}": level for level in range(1, 7)}
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Tags, roles and class or id keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments "
    "consent cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar sidenav social sponsor sponsored subscribe topbar topnav "
    "widget".split()
)
# Ids that mark the content on pages without a <main> element.
_CONTENT_IDS = frozenset("content main main-content maincontent".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Classes such as "has-sidebar", "tag-cookies", "post-header" or "ad-free" describe content and do not mark boilerplate.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![a-z])(?:(?:has|with|no|tag|category)[-_]\S*+|(?:article|entry|post)[-_]+header"
    r"|(?:ads?|comments)[-_]+(?:closed|disabled|enabled|free|open)(?![a-z]))"
)
_NAME_WORD = re.compile("[a-z]+")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z][a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class TextBlock(NamedTuple):
    """Text between two block-level tags, with HTML entities decoded and whitespace collapsed.

    ``heading`` is the heading level, or 0 for other text.
    """

    text: str
    region: int
    container: int
    path: int
    depth: int
    heading: int
    is_links: bool


class _Element(NamedTuple):
    """An open element. ``container`` identifies the element grouping its paragraphs; ``path`` hashes the path to it."""

    tag: str
    region: int = UNMARKED
    container: int = 0
    path: int = 0
    depth: int = 0
    # The region overridden by a <form> or <header>, saved because either may wrap parts of the article.
    veiled_region: int | None = None


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's text blocks in document order, without scripts, styles, comments or markup.

    If all are boilerplate or links, assume a misleadingly named wrapper and reparse, accepting articles inside it.
    """
    blocks = _parse_html(html, _Page(trusted=(MAIN,)))
    has_content = any(
        block.region != FURNITURE and not block.is_links for block in blocks
    )
    return blocks if has_content else _parse_html(html, _Page(trusted=(MAIN, ARTICLE)))


def _parse_html(html: str, page: "_Page") -> list[TextBlock]:
    parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    page.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), attributes)
        if text:
            page.add_text(text)
    page.end_block()
    return page.blocks


class _Page:
    """Parser state for one page. An element that declares a ``trusted`` region keeps it even inside boilerplate."""

    def __init__(self, trusted: tuple[int, ...]):
        self._trusted = trusted
        self._in_link = False
        self.blocks: list[TextBlock] = []
        self._stack = [_Element("")]
        self._n_open = Counter()
        self._n_containers = 0
        self._begun_articles: set[int] = set()
        self._pieces: list[str] = []
        self._link_length = 0

    def add_text(self, text: str) -> None:
        self._pieces.append(unescape(text) if "&" in text else text)
        if self._in_link and self._n_open["a"]:
            self._link_length += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        declared = _declared_region(tag, attributes)
        if tag in _INLINE and (
            tag in _VOID or declared is None and tag not in ("a", "span")
        ):
            return
        if tag not in _INLINE or declared is not None:
            self.end_block()
        if tag in _VOID or attributes.endswith("/") and tag != "a":
            return
        if tag == "a" or tag in _CLOSED_BY_SIBLING and self._stack[-1].tag == tag:
            self.close(tag)
        elif tag not in _INLINE and self._stack[-1].tag == "p":
            self.close("p")
        self._stack.append(self._child(tag, declared, attributes))
        self._n_open[tag] += 1
        if tag == "a":
            self._in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        n_open = self._n_open[tag]
        if tag == "a":
            self._in_link = False
        if tag in _INLINE:
            # An inline end tag closes only its own element, never a block element still open inside it.
            if self._stack[-1].tag != tag:
                return
            if self._stack[-1].region != self._stack[-2].region:
                self.end_block()
        else:
            self.end_block()
        while n_open and self._n_open[tag] == n_open:
            self._n_open[self._stack.pop().tag] -= 1

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1]
            # Text directly inside a container is treated as a paragraph of the parent container.
            owner = (
                self._stack[-2]
                if element.tag in _CONTAINERS and element.region != ARTICLE
                else element
            )
            heading = _HEADINGS.get(element.tag, 0)
            is_links = 2 * self._link_length > len(text)
            block = TextBlock(
                text,
                element.region,
                owner.container,
                owner.path,
                owner.depth,
                heading,
                is_links,
            )
            self.blocks.append(block)
            if block.region == ARTICLE:
                self._begun_articles.add(block.container)
        self._pieces, self._link_length = [], 0

    def _child(self, tag: str, declared: int | None, attributes: str) -> _Element:
        _, region, container, path, depth, saved_region = parent = self._stack[-1]
        if saved_region is not None and (
            declared not in (None, FURNITURE)
            or tag in _HEADINGS
            and saved_region > UNMARKED
        ):
            region, saved_region = saved_region, None
        elif (
            declared in self._trusted
            and region == FURNITURE
            and self._n_open["article"] == 0
        ):
            region = UNMARKED
        # Treat a nested article as a comment, unless the outer one has no text yet and is only a wrapper.
        if (
            declared == FURNITURE
            or tag == "article"
            and region == ARTICLE
            and container in self._begun_articles
        ):
            can_wrap = tag == "header" or tag == "form" and region == UNMARKED
            region, saved_region = FURNITURE, (
                region if can_wrap and region != FURNITURE else None
            )
        elif declared is not None and region != FURNITURE:
            region = max(region, declared)
        if (tag in _CONTAINERS or region == ARTICLE) and ARTICLE not in (
            parent.region,
            parent.veiled_region,
        ):
            self._n_containers += 1
            path_segment = " ".join((tag, *_NAME_WORD.findall(attributes)))
            container = self._n_containers
            path = crc32(path_segment.encode(), path)
            depth = depth + 1
        return _Element(tag, region, container, path, depth, saved_region)


def _declared_region(tag: str, attributes: str) -> int | None:
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    if attributes and tag not in ("html", "body", "main"):
        lowered = (
            attributes
            if attributes.islower()
            else _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
        )
        values = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(lowered)}
        # Ignore heading ids, which are usually generated from the heading text.
        class_and_id = (
            values.get("class", "")
            + " "
            + ("" if tag in _HEADINGS else values.get("id", ""))
        )
        if (
            "hidden" in values
            or values.get("aria-hidden") == "true"
            or values.get("role") in _BOILERPLATE_ROLES
            or _HIDDEN_STYLE.search(values.get("style", ""))
            or not _BOILERPLATE_KEYWORDS.isdisjoint(
                _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", class_and_id))
            )
        ):
            return FURNITURE
        tag = values.get("role", tag)
        if tag == "div" and values.get("id") in _CONTENT_IDS:
            return UNMARKED
    return ARTICLE if tag == "article" else MAIN if tag == "main" else None
