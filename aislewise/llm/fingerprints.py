"""Document fingerprinting based on locally consistent parsing.

The code points of a text are grouped into phrases, each phrase is hashed from its symbols, and the hashes are grouped
recursively until a single root remains. Deterministic coin tossing (Cole and Vishkin, 1986) picks phrase boundaries
from only a few neighbouring symbols. A substring is therefore split the same way regardless of its position, except
near its ends, and all its occurrences share their interior phrases at every level.

A fingerprint consists of the root hash, a colon, and a MinHash sketch of the phrase hashes. Null is treated as an
empty string. Texts are never truncated, and no shuffle is required.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    inline,
    lit,
    split,
    substring_index,
    try_divide,
    when,
    zip_with,
)

from aislewise.llm.tokens import (
    GOLDEN_RATIO,
    to_list_array,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    apply_text_kernel,
)

SKETCH_BINS = 128
# Level 1 phrases are about three characters long, so any two texts in the same language share many of them.
MIN_SKETCH_LEVEL = 2

# Four rounds reduce 64-bit hashes to six colours.
_COIN_TOSS_ROUNDS = 4
_EMPTY_BIN = 0xFFFF


class _Level(NamedTuple):
    """Symbols of a batch of texts, in text order: each symbol's hash, text index and start offset in code points."""

    names: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    def opens_text(self) -> np.ndarray:
        return np.diff(self.owners, prepend=-1) != 0

    def is_root(self) -> np.ndarray:
        is_text_start = self.opens_text()
        return is_text_start & np.roll(is_text_start, -1)

    def take(self, indices: np.ndarray) -> "_Level":
        return _Level(self.names[indices], self.owners[indices], self.starts[indices])


def _collapse_runs(level: _Level) -> _Level:
    """Collapse each run of equal symbols into one, since coin tossing requires adjacent symbols to differ."""
    run_starts = np.flatnonzero(
        level.opens_text() | (level.names != np.roll(level.names, 1))
    )
    run_lengths = np.diff(run_starts, append=len(level.names)).view(np.uint64)
    runs = level.take(run_starts)
    return runs._replace(names=mix64(runs.names + run_lengths * GOLDEN_RATIO))


def _coin_toss(colours: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Recolour each symbol using the index and value of the lowest bit that differs from its left neighbour."""
    diff_bits = colours ^ np.roll(colours, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)


def _group_into_phrases(level: _Level) -> _Level:
    """Start a phrase at every local maximum of the colours. Interior phrases have two to ten symbols."""
    is_text_start = level.opens_text()
    colours = level.names
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        colours = _coin_toss(colours, text_starts)
    is_peak = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    # Neither the second nor the last symbol of a text starts a phrase, so each level at least halves the length.
    is_boundary = is_text_start | (
        is_peak & ~np.roll(is_text_start, 1) & ~np.roll(is_text_start, -1)
    )
    boundaries = np.flatnonzero(is_boundary)
    positions = np.arange(len(is_boundary)) - boundaries[np.cumsum(is_boundary) - 1]
    factors = mix64(np.arange(1, positions.max() + 2, dtype=np.uint64)) | 1
    return _Level(
        mix64(np.add.reduceat(level.names * factors[positions], boundaries)),
        level.owners[boundaries],
        level.starts[boundaries],
    )


def _parse_levels(texts: list[str]) -> Iterator[tuple[int, _Level]]:
    """Yield each level's number and phrases, starting at 1. A text drops out once reduced to its root phrase."""
    offsets = sizes_to_offsets([len(text) for text in texts])
    text_indices = offsets_to_parent_indices(offsets)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    level = _Level(
        code_points,
        text_indices.astype(np.int32),
        (np.arange(len(code_points)) - offsets[text_indices]).astype(np.int32),
    )
    height = 0
    while len(level.names):
        height = height + 1
        level = _group_into_phrases(_collapse_runs(level))
        yield height, level
        level = level.take(~level.is_root())


def _fingerprints(texts: pa.Array) -> pa.Array:
    root_hashes = np.zeros(len(texts), np.uint64)
    sketches = np.full(len(texts) * SKETCH_BINS, np.iinfo(np.uint64).max)
    for height, level in _parse_levels(texts.to_pylist()):
        roots = level.take(level.is_root())
        root_hashes[roots.owners] = roots.names
        hashes, text_indices, _ = level if height >= MIN_SKETCH_LEVEL else roots
        np.minimum.at(
            sketches,
            text_indices * SKETCH_BINS + (hashes % SKETCH_BINS).view(np.int64),
            hashes,
        )
    is_empty = sketches == np.iinfo(np.uint64).max
    bins = (
        np.where(is_empty, _EMPTY_BIN, sketches % _EMPTY_BIN)
        .astype(">u2")
        .reshape(-1, SKETCH_BINS)
    )
    return pa.array(
        [
            f"{root:016x}:{row.tobytes().hex('.', 2)}"
            for root, row in zip(root_hashes, bins)
        ],
        pa.string(),
    )


def _extract_phrase_lists(texts: pa.Array, lowest_level: int) -> pa.Array:
    strings = texts.to_pylist()
    lengths = np.array([len(text) for text in strings], np.int64)
    level_tables = [np.zeros((5, 0), np.int64)]
    for height, level in _parse_levels(strings):
        if height >= lowest_level:
            hashes, text_indices, starts = level
            ends = np.where(
                np.roll(level.opens_text(), -1),
                lengths[text_indices],
                np.roll(starts, -1),
            )
            level_tables.append(
                np.stack(
                    [
                        text_indices,
                        np.full_like(text_indices, height),
                        starts,
                        ends - starts,
                        hashes.view(np.int64),
                    ]
                )
            )
    table = np.hstack(level_tables)
    text_indices, *fields = table[:, np.argsort(table[0], kind="stable")]
    rows = pa.StructArray.from_arrays(fields, ["level", "start", "length", "name"])
    return to_list_array(
        np.searchsorted(text_indices, np.arange(len(strings) + 1)), rows
    )


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text. The result is deterministic across batches and machines."""
    return apply_text_kernel(_fingerprints, "string", text)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrases from their fingerprints. Two empty texts score 1."""
    empty_bin = f"{_EMPTY_BIN:04x}"
    bins = [split(substring_index(side, ":", -1), r"\.") for side in (left, right)]
    matches = array_compact(
        zip_with(
            *bins,
            lambda a, b: when(
                (a != empty_bin) | (b != empty_bin), (a == b).cast("int")
            ),
        )
    )
    return aggregate(
        matches,
        array(lit(0), lit(0)),
        lambda acc, is_match: array(acc[0] + is_match, acc[1] + 1),
        lambda acc: coalesce(try_divide(acc[0], acc[1]), lit(1.0)),
    )


def extract_phrases(docs: DataFrame, lowest_level: int = 4) -> DataFrame:
    """Parse ``text`` into one row per phrase: ``doc_id``, ``level``, ``start`` (0-based), ``length`` and ``name``.

    Join on ``name``, the phrase hash, to find shared passages and their offsets. Phrases are about three times as long
    as those one level below. A text that is reduced to a single phrase before ``lowest_level`` produces no rows.
    """
    return_type = (
        "array<struct<level: bigint, start: bigint, length: bigint, name: bigint>>"
    )
    return docs.select(
        "doc_id",
        inline(
            apply_text_kernel(
                partial(_extract_phrase_lists, lowest_level=lowest_level),
                return_type,
                "text",
            )
        ),
    )
