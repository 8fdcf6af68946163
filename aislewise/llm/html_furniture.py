"""Detect boilerplate lines anywhere in a page from their markup labels, links, wording or structure."""

import re
from collections import defaultdict
from itertools import islice, pairwise

from aislewise.llm.html_lines import Element, Line

# Comment section headings and ad labels in English, French, German and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader|user)\S* )?(?:comments?|commentaires?|kommentare?|comentarios?)[\W\d]*"
    r"|\d+ (?:comments?|repl(?:y|ies)|responses?)(?: (?:on|to) .*)?|(?:add|leave|post) a (?:comment|reply)",
    re.IGNORECASE,
)
_AD_MARKERS = frozenset(
    "advertisement anzeige publicidad publicité sponsored werbung".split()
)
_SENTENCE_END_PATTERN = re.compile(r"\w[.!?:]\W?$")

# Bylines, taglines and copyright notices are shorter than this.
SHORT_LINE_LENGTH = 80
PAGE_TAGS = ("", "html", "body")
_MAX_ANCESTOR_CONTAINERS = 4


def remove_boilerplate(lines: list[Line]) -> list[Line]:
    """Return the non-boilerplate lines, setting ``follows_menu`` on each."""
    page_length = sum(
        len(line.text)
        for line in lines
        if not (line.block.is_furniture or line.is_mostly_links)
    )
    content_lines, skipped_links = [], 0
    for line, *flags in zip(lines, _flag_link_lists(lines), _flag_comments(lines)):
        if (
            line.block.is_furniture
            or any(flags)
            or _is_notice(line)
            or _is_menu_header(line, page_length)
        ):
            skipped_links += line.links
        else:
            line.follows_menu, skipped_links = skipped_links > 2, 0
            content_lines.append(line)
    return content_lines


def _flag_link_lists(lines: list[Line]) -> list[bool]:
    """Flag link lists within a line or across adjacent lines. A single link is kept, as it may be a citation."""
    link_counts = [
        0,
        *(
            max(1, line.links) * (line.is_mostly_links and not line.block.is_furniture)
            for line in lines
        ),
        0,
    ]

    def is_prose(line: Line) -> bool:
        if line.block.tag == "p":
            return bool(
                line.block.article
                or line.block.length > line.links
                and _SENTENCE_END_PATTERN.search(line.text)
            )
        return line.is_heading and bool(line.block.article)

    return [
        line.is_mostly_links and sum(link_counts[i : i + 3]) > 1 and not is_prose(line)
        for i, line in enumerate(lines)
    ]


def _flag_comments(lines: list[Line]) -> list[bool]:
    """Flag comments after prose: a thread, or a comments section up to the next heading of equal or higher rank."""
    flags = []
    heading_tag = ""
    container = None
    has_heading = False
    has_prose = False
    threads = _find_comment_threads(lines)
    for line in lines:
        block = line.block
        if container and (
            not container.holds(block)
            or line.is_heading
            and block.tag <= heading_tag
            and block.box is container
        ):
            container = None
        if block.tag == "h1":
            container, has_prose = None, False
        elif has_prose and not container and not block.is_furniture:
            if line.is_heading and _COMMENTS_HEADING_PATTERN.fullmatch(line.text):
                heading_tag = block.tag
                container = _find_enclosing_container(line)
            elif has_heading:
                heading_tag, container = "", threads.get(block)
        has_heading |= block.tag in ("h1", "h2") and not block.is_furniture
        has_prose |= len(line.text) >= SHORT_LINE_LENGTH and not (
            line.is_heading or block.is_furniture
        )
        flags.append(container is not None)
    return flags


def _find_enclosing_container(line: Line) -> Element | None:
    """Return the line's nearest enclosing container that also contains other text."""
    ancestors = islice(line.block.boxes(), _MAX_ANCESTOR_CONTAINERS)
    return next(
        (
            container
            for container in ancestors
            if container.length + container.link_length > len(line.text)
        ),
        None,
    )


def _find_comment_threads(lines: list[Line]) -> dict[Element, Element]:
    """Find elements made of similar containers that each start with a byline, keyed by the first byline's block."""
    post_groups = defaultdict(dict)
    for prev_line, line in pairwise(lines):
        if (
            line.block.tag == "div"
            and len(line.text) < SHORT_LINE_LENGTH
            and not line.text.endswith(".")
        ):
            post = _find_enclosing_container(line)
            if (
                post
                and not post.holds(prev_line.block)
                and not post.holds_heading
                and not post.is_furniture
            ):
                post_groups[post.parent, post.tag, post.style_class][post] = line.block
    return {
        next(iter(bylines.values())): thread
        for (thread, *_), bylines in post_groups.items()
        if len(bylines) > 1
        and thread.length - sum(post.length for post in bylines) < SHORT_LINE_LENGTH
    }


def _is_notice(line: Line) -> bool:
    """Check whether the line is an ad label, a link-only div or a page-level copyright notice."""
    block = line.block
    if block.tag == "div" and (
        line.text.lower() in _AD_MARKERS or line.is_mostly_links and not block.length
    ):
        return True
    return (
        block.box.tag in PAGE_TAGS
        and len(line.text) < SHORT_LINE_LENGTH
        and line.text.startswith("\N{COPYRIGHT SIGN}")
    )


def _is_menu_header(line: Line, page_length: int) -> bool:
    """Check whether the line is a short label, such as the site name, in a container that is otherwise a menu."""
    container = line.block.box
    has_little_text = (
        container.length < SHORT_LINE_LENGTH
        and 2 * container.length < min(page_length, container.link_length)
    )
    return has_little_text and not line.block.in_story and not line.is_mostly_links
