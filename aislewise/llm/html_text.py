"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves one line per block, with blank lines where a menu was removed or the layout group changes.
A line block is a sliding window of lines. Its text length rises sharply at the start of the article and drops to zero
at the end, and the text between these points is kept. Density also drops between the sections of an article, so gaps
are bridged within the container that starts with the article's headline.
"""

from collections import Counter
from collections.abc import Hashable
from itertools import pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from aislewise.llm.html_furniture import PAGE_TAGS, remove_boilerplate
from aislewise.llm.html_lines import Element, Line, parse_lines
from aislewise.llm.tokens import apply_text_kernel
from aislewise.session import repartition_if_small

WINDOW_LINES = 3
# A window is dense if it reaches this fraction of the page maximum. A relative threshold also suits very short articles.
PEAK_DENSITY_RATIO = 0.5
# Under the page's headline, a window with at least this many characters also counts as dense.
MIN_PEAK_WITH_HEADING = 120

# Score multipliers for segments under these heading levels.
_HEADING_WEIGHTS = {"h1": 8, "h2": 3}
# A heading starts a container if at most this many elements (too few for a menu) precede it in that container.
_OPENING_ELEMENTS = 5
_EMBEDDED_CONTENT_TAGS = frozenset("blockquote caption figcaption pre td th".split())


class _Segment(NamedTuple):
    """Lines between two density gaps: their indices, peak window length, and whether that peak counts as dense."""

    places: range
    peak: float
    surges: bool


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the article ``text`` and its length ``n_chars``, overwriting those columns if present.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    Pages that are null, empty or have no article produce an empty string. Pages are never truncated, malformed markup
    is tolerated, duplicate rows are preserved, and the extraction itself requires no shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(html) for html in html_batch.to_pylist()], pa.string()
        )

    extracted = (
        repartition_if_small(pages)
        .withColumn("text", apply_text_kernel(extract_batch, "string", "html"))
        .drop("html")
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_article(html: str) -> str:
    """Extract the article text from a single page."""
    lines = _restrict_to_declared_content(remove_boilerplate(parse_lines(html)))
    segments = _split_into_segments(lines)
    if not segments:
        return ""
    seed, start = max(
        zip(segments, _find_article_starts(lines, segments)),
        key=lambda candidate: _score_segment(lines, *candidate),
    )
    container = _find_heading_container(lines[start], lines[seed.places[0]])
    indices = (
        _expand_within_container(lines, segments, seed, container)
        if container
        else _expand_to_neighbours(lines, segments, seed)
    )
    return "\n\n".join(lines[i].text for i in [*range(start, indices[0]), *indices])


def _split_into_segments(lines: list[Line]) -> list[_Segment]:
    """Sum text lengths over a sliding window of lines, and split the page wherever the sum drops to zero."""
    lengths = [0 if line.is_mostly_links else len(line.text) for line in lines]
    if not any(lengths):
        return []
    group_keys = [_layout_group_key(line) for line in lines]
    is_boundary = [
        line.follows_menu or key != prev_key
        for line, prev_key, key in zip(lines, [None, *group_keys], group_keys)
    ]
    positions = np.cumsum(1 + WINDOW_LINES * np.array(is_boundary))
    window_sums = np.convolve(np.bincount(positions, lengths), np.ones(WINDOW_LINES))
    starts = np.flatnonzero(np.diff(np.cumsum(window_sums == 0)[positions], prepend=-1))
    peaks = np.maximum.reduceat(window_sums[positions], starts).tolist()
    threshold = PEAK_DENSITY_RATIO * window_sums.max()
    spans = pairwise([*starts.tolist(), len(lines)])
    return [
        _Segment(range(*span), peak, peak >= threshold)
        for span, peak in zip(spans, peaks)
        if peak
    ]


def _find_article_starts(lines: list[Line], segments: list[_Segment]) -> list[int]:
    """Return the candidate article start index for each segment. Headlines are too short to detect by density."""
    indices = np.arange(len(lines))
    last_headline = np.maximum.accumulate(
        np.where([_is_headline(line) for line in lines], indices, -1)
    )
    last_menu = np.maximum.accumulate(
        np.where([line.follows_menu for line in lines], indices, -1)
    )

    def find_start(segment_indices: range) -> int:
        first = segment_indices[0]
        headline = int(last_headline[segment_indices[:WINDOW_LINES][-1]])
        if headline >= first:
            return headline
        if headline >= 0 and (
            last_menu[first] <= headline or not lines[first].is_heading
        ):
            is_near = first - headline <= WINDOW_LINES and last_menu[first] <= headline
            if is_near or _find_heading_container(lines[headline], lines[first]):
                return headline
        preceding_indices = range(
            first - 1, max(first - WINDOW_LINES, last_menu[first], 0) - 1, -1
        )
        return min(
            takewhile(lambda i: lines[i].is_heading, preceding_indices), default=first
        )

    return [find_start(segment.places) for segment in segments]


def _is_headline(line: Line) -> bool:
    return line.block.tag == "h1" and (line.block.in_story or not line.is_mostly_links)


def _find_heading_container(heading: Line, line: Line) -> Element | None:
    """Return the innermost container of both lines, if it starts with the heading and is not the whole page."""
    if not heading.is_heading or line.block.article:
        return None
    candidates = takewhile(
        lambda container: heading.block.number - container.number
        <= _OPENING_ELEMENTS + 1,
        heading.block.boxes(),
    )
    return next(
        (
            container
            for container in candidates
            if container.holds(line.block) and container.tag not in PAGE_TAGS
        ),
        None,
    )


def _score_segment(
    lines: list[Line], segment: _Segment, start: int
) -> tuple[bool, float, float]:
    """Return a sort key that prefers dense text in the headline's container, then the most prose in one container.

    Measuring prose per container prevents comment threads from outscoring the article.
    """
    start_line = lines[start]
    container_lengths = Counter()
    for line in lines[segment.places.start : segment.places.stop]:
        container = line.block.box
        container_lengths[
            container.parent if container is line.block else container
        ] += (0 if line.is_heading else len(line.text))
    prose_length = max(container_lengths.values())
    has_headline = _is_headline(start_line) and bool(
        _find_heading_container(start_line, lines[segment.places[-1]])
    )
    is_article = (
        has_headline
        and prose_length > 0
        and (segment.surges or min(prose_length, segment.peak) >= MIN_PEAK_WITH_HEADING)
    )
    return (
        is_article,
        prose_length * _HEADING_WEIGHTS.get(start_line.block.tag, 1),
        segment.peak,
    )


def _expand_within_container(
    lines: list[Line], segments: list[_Segment], seed: _Segment, container: Element
) -> list[int]:
    """Return line indices for ``seed``, later sections in its headline's ``container``, and continuations after it."""
    container_indices = [
        i for i in range(seed.places[0], len(lines)) if container.holds(lines[i].block)
    ]
    longest_line = max(
        (lines[i] for i in container_indices if i in seed.places),
        key=lambda line: len(line.text),
    )
    heading_containers = {
        lines[i].block.box for i in container_indices if lines[i].is_heading
    }

    def continues_article(line: Line) -> bool:
        line_container = line.block.box
        if (
            _layout_group_key(line) == _layout_group_key(longest_line)
            or line_container is container
            or line.block.tag in _EMBEDDED_CONTENT_TAGS
        ):
            return True
        is_section = (
            line_container.parent is longest_line.block.box.parent
            or line_container in heading_containers
            and line_container.parent.box is container
        )
        return is_section and line_container is not line.block and not line.is_heading

    end = max(
        i for i in container_indices if i in seed.places or continues_article(lines[i])
    )
    indices = list(range(container_indices[0], end + 1))
    for segment in segments if container.style_class else ():
        trailing = [i for i in segment.places if i > container_indices[-1]]
        is_continuation = (
            trailing
            and _layout_group_key(lines[trailing[0]]) == _layout_group_key(longest_line)
            and not lines[trailing[0]].is_heading
        )
        if (
            is_continuation
            and sum(len(lines[i].text) for i in trailing)
            >= PEAK_DENSITY_RATIO * seed.peak
        ):
            indices += trailing
    return indices


def _expand_to_neighbours(
    lines: list[Line], segments: list[_Segment], seed: _Segment
) -> list[int]:
    """Return line indices for ``seed`` and the dense segments not separated from it by a menu.

    An image or table can interrupt an article without ending it, so each layout group is included up to its last line.
    """
    menu_counts = np.cumsum([line.follows_menu for line in lines])
    starts = [
        segment.places[0] for segment in segments if segment.surges or segment is seed
    ]
    group_keys = {
        _layout_group_key(lines[start])
        for start in starts
        if menu_counts[start] == menu_counts[seed.places[0]]
    }
    indices = [
        i for i, line in enumerate(lines) if _layout_group_key(line) in group_keys
    ]
    return list(range(indices[0], indices[-1] + 1))


def _restrict_to_declared_content(lines: list[Line]) -> list[Line]:
    """Filter to the content marked up as main or article, if there is any and it is more than a teaser."""
    lines = [line for line in lines if line.block.in_main] or lines
    article_lines = [line for line in lines if line.block.article]
    articles_with_headline = {
        line.block.article for line in article_lines if line.block.tag == "h1"
    }
    if articles_with_headline:
        return [
            line
            for line in article_lines
            if line.block.article in articles_with_headline
        ]
    max_article_length = max(
        (line.block.article.length for line in article_lines), default=0
    )
    non_article_length = sum(len(line.text) for line in lines if not line.block.article)
    headline_containers = {line.block.box for line in lines if _is_headline(line)}
    prose_length = sum(
        len(line.text)
        for line in lines
        if line.block.box in headline_containers and not line.is_heading
    )
    if (
        3 * max_article_length < non_article_length
        or prose_length >= MIN_PEAK_WITH_HEADING
    ):
        return lines
    return [line for line in lines if line.block.article or line.block.tag == "h1"]


def _layout_group_key(line: Line) -> Hashable:
    """Return the line's layout group key. Sibling containers that are styled alike or hold one line each share a key."""
    container = line.block.box
    if line.block.article:
        return line.block.article
    return (
        (container.parent, container.tag, container.style_class)
        if container.style_class or container is line.block
        else container
    )
