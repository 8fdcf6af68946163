"""Parse an HTML page into one line of text per block."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article body center div html main section td".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre section "
        "summary table tbody tfoot th thead tr ul".split()
    )
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Words in a class, id or role attribute that indicate non-article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header masthead menu menubar "
    "modal nav navbar navigation newsletter notice pager pagination popup promo search share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_SECONDARY_CONTENT_WORDS = frozenset(
    "comment comments discussion disqus recommended related replies reply respond responses teaser".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_WRAPPER_WORDS = _ARTICLE_WORDS | frozenset(
    "blog container content layout main page wrap wrapper".split()
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|is|no|tag|with)[-_]\S*|\S*[-_](?:closed|enabled|open)(?!\S))"
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Minimum text length for an element with a heading to be a candidate article, even if not marked up as one.
_MIN_ARTICLE_LENGTH = 400


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with inherited context: nearest ``block`` and container (``box``), outermost ``article``."""

    tag: str
    parent: Element | None = None
    style_class: str = ""
    block: Element | None = None
    box: Element | None = None
    article: Element | None = None
    in_main: bool = False
    in_link: bool = False
    in_code: bool = False
    in_story: bool = False
    in_other_story: bool = False
    is_unseen: bool = False
    is_furniture: bool = False
    may_wrap: bool = False
    holds_story: bool = False
    holds_heading: bool = False
    # Character counts outside and inside links, excluding boilerplate descendants.
    length: int = 0
    link_length: int = 0
    # Elements are numbered in pre-order, so an element's descendants form a contiguous range right after it.
    number: int = 0
    descendants: int = 0

    def holds(self, other: Element) -> bool:
        return 0 <= other.number - self.number <= self.descendants

    def boxes(self) -> Iterator[Element]:
        """Yield the enclosing layout containers, innermost first."""
        container = self.box
        while container:
            yield container
            container = container.parent and container.parent.box


@dataclass(slots=True)
class Line:
    text: str
    block: Element
    links: int
    is_mostly_links: bool
    follows_menu: bool = False

    @property
    def is_heading(self) -> bool:
        return self.block.tag in HEADING_TAGS


def _extract_attribute_words(attributes: dict) -> set[str]:
    labels = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return {
        word.lower()
        for word in _WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", labels))
    }


def _is_hidden(attributes: dict) -> bool:
    has_hidden_style = bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _create_child(parent: Element, tag: str, attributes: dict) -> Element:
    element = Element(tag, parent, attributes.get("class") or "")
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    # Skip misleading labels: heading ids repeat the heading text, syntax highlighting uses classes like "comment",
    # and labels on html, body or main describe the whole page.
    use_labels = attributes and not (
        tag in HEADING_TAGS or tag in ("html", "body") or is_main or parent.in_code
    )
    words = _extract_attribute_words(attributes) if use_labels else set()
    is_secondary_content = bool(words & _SECONDARY_CONTENT_WORDS) or tag == "aside"
    # An article's header contains its headline, so it is not boilerplate. A nested article is treated as a comment.
    element.in_story = (
        parent.in_story or is_main or is_article or bool(words & _ARTICLE_WORDS)
    )
    exempt_names = {"header"} if element.in_story else set()
    words -= exempt_names
    is_boilerplate_tag = (tag in _BOILERPLATE_TAGS and tag not in exempt_names) or (
        tag == "article" and bool(parent.article)
    )

    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.box = element if tag in _CONTAINER_TAGS else parent.box
    element.article = parent.article or (element if is_article else None)
    element.in_main = parent.in_main or is_main
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    element.in_code = parent.in_code or tag in ("pre", "code")
    element.in_other_story = parent.in_other_story or is_secondary_content
    element.is_furniture = (
        is_boilerplate_tag or is_secondary_content or bool(words & _BOILERPLATE_WORDS)
    )
    element.is_unseen = (
        parent.is_unseen
        or tag in _INVISIBLE_TAGS
        or (element.is_furniture and tag not in _BLOCK_TAGS)
        or (bool(attributes) and _is_hidden(attributes))
    )
    element.holds_story = (
        is_main or is_article or tag == "h1"
    ) and not element.in_other_story
    element.holds_heading = tag in HEADING_TAGS
    element.may_wrap = not element.in_other_story and (
        tag == "form" if is_boilerplate_tag else bool(words & _WRAPPER_WORDS)
    )
    return element


class _LineParser(HTMLParser):
    """Lenient HTML parser that, like a browser, tolerates missing, unmatched or misnested end tags."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self):
        super().__init__()
        self.page = self._open = Element("")
        self._open.block = self._open.box = self._open
        self._open_tags = Counter()
        self._pieces = []
        self._links = 0
        self._link_length = 0
        self._after_break = False
        self.elements, self.lines = [], []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if (
            tag in _BLOCK_TAGS
            and not self._open.is_unseen
            or tag == "br"
            and self._after_break
        ):
            self.end_line()
        block = self._open.block
        if tag in _BLOCK_TAGS and (
            block.tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(block.tag)
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._open = _create_child(self._open, tag, dict(attrs))
            self._open_tags[tag] += 1
            self._links += tag == "a"
            self.elements.append(self._open)
            self._open.number = len(self.elements)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag == "p":
            self.end_line()

    def handle_data(self, data: str) -> None:
        if not self._open.is_unseen:
            self._pieces.append(data)
            self._link_length += len(data.strip()) if self._open.in_link else 0
            self._after_break = self._after_break and data.isspace()

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open.block is self._open and not self._open.is_unseen:
                self.end_line()
            closed_tag, self._open = self._open.tag, self._open.parent
            self._open_tags[closed_tag] -= 1

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._open.block
            self.lines.append(
                Line(text, block, self._links, 2 * self._link_length > len(text))
            )
            block.length += max(0, len(text) - self._link_length)
            block.link_length += self._link_length
        self._pieces, self._links, self._link_length, self._after_break = (
            [],
            0,
            0,
            False,
        )


def parse_lines(html: str) -> list[Line]:
    """Return the page's visible text blocks, setting ``is_furniture`` on boilerplate such as menus and ads."""
    parser = _LineParser()
    # HTMLParser raises on unknown marked sections and overlong numeric character references. Browsers tolerate both.
    html = _NUMERIC_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<! ["))
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    parser.end_line()
    _accumulate_stats(parser.elements)
    for element in parser.elements:
        element.is_furniture = (
            element.parent.is_furniture
            or element.is_furniture
            and not _is_content_wrapper(element, parser.page)
        )
    return parser.lines


def _accumulate_stats(elements: list[Element]) -> None:
    """Aggregate subtree statistics bottom-up, excluding content that is definitely boilerplate."""
    for element in reversed(elements):
        parent = element.parent
        parent.descendants += 1 + element.descendants
        element.may_wrap &= (
            element.holds_heading and element.length >= _MIN_ARTICLE_LENGTH
        )
        element.may_wrap |= element.holds_story and element.tag != "header"
        if element.may_wrap or not element.is_furniture:
            parent.length += element.length
            parent.link_length += element.link_length
            parent.holds_story |= element.holds_story
            parent.holds_heading |= element.holds_heading


def _is_content_wrapper(element: Element, page: Element) -> bool:
    """Check whether apparent boilerplate, like a form or "sidebar-layout", wraps the article and most of the text."""
    return (
        element.may_wrap
        and element.holds_story == page.holds_story
        and 2 * element.length > page.length
    )
