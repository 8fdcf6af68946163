"""Cutting a batch of texts into hashed tokens inside a task, with array operations and no loop over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

GOLDEN_RATIO = 0x9E3779B97F4A7C15

# Work arrays are some tens of times the size of the text, so a batch is taken in chunks that stay in the CPU's cache.
_CHUNK_BYTES = 1 << 18
_BYTES_PER_ROW = 1 << 9

_BLANK, _WORD, _MARK = range(3)
BYTE_KINDS = np.array(
    [
        (
            _BLANK
            if byte <= 0x20
            else _WORD if byte >= 0x80 or chr(byte).isalnum() else _MARK
        )
        for byte in range(256)
    ],
    np.uint8,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, by the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of whole texts, in order, with null made empty. A text is never cut."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // _CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *cuts, len(texts)]):
        yield texts[start:stop]


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], returns: str, text: Column | str
) -> Column:
    """A column of type ``returns``, computed by a ``kernel`` that maps a chunk of texts to as many values."""

    def on_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in iter_chunks(texts)])

    return arrow_udf(on_texts, returns)(make_valid_utf8(text))


@dataclass(frozen=True)
class Tokens:
    """The tokens of some texts. Token ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` divides them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray

    def left_in_text(self) -> np.ndarray:
        """How many tokens each text has from this one on."""
        return self.offsets[1:][self.owners] - np.arange(len(self.owners))

    def ngrams(self, values: np.ndarray, length: int) -> np.ndarray:
        """For each token, a hash of the ``length`` values that start there, or of as many as its text has left."""
        left, grams = self.left_in_text(), values.copy()
        for step in range(1, length):
            grams *= GOLDEN_RATIO
            grams[:-step] += values[step:] * (left[:-step] > step)
        return mix64(grams)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.offsets) - 1).astype(
            np.float64
        )


def tokenize(texts: pa.Array, *, lower: bool, marks: bool) -> Tokens:
    """Words are runs of letters, digits and characters beyond ASCII. With ``marks``, runs of punctuation count too."""
    texts = (pc.utf8_lower(texts) if lower else texts).cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]

    kinds = BYTE_KINDS.take(data)
    is_edge = np.ones(len(data) + 1, bool)
    is_edge[1:-1] = kinds[1:] != kinds[:-1]
    is_edge[bounds] = True
    edges = np.flatnonzero(is_edge)
    run_kinds = kinds[edges[:-1]]
    runs = np.flatnonzero(run_kinds != _BLANK if marks else run_kinds == _WORD)
    starts, ends = edges[runs], edges[runs + 1]
    offsets = np.searchsorted(starts, bounds)
    return Tokens(
        data,
        starts,
        ends,
        _hash_spans(data, starts, ends),
        offsets,
        offsets_to_parent_indices(offsets),
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans of bytes by reading them eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data), "<u8", padded, strides=(1,))
    first_piece = sizes_to_offsets((ends - starts + 7) >> 3)
    span = offsets_to_parent_indices(first_piece)
    piece = np.arange(len(span)) - first_piece[span]
    at = starts[span] + 8 * piece
    bits_past_end = 8 * np.maximum(at + 8 - ends[span], 0)
    pieces = (eight_from[at] << bits_past_end.view(np.uint64)) + piece.view(
        np.uint64
    ) * GOLDEN_RATIO
    return np.add.reduceat(mix64(pieces), first_piece[:-1])


@dataclass(frozen=True)
class HashCounts:
    """For each text, its distinct hashes in ascending order, and how often each occurs."""

    values: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray) -> HashCounts:
        hashes = hashes.view(np.int64).copy()
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_edge = np.ones(len(hashes) + 1, bool)
        is_edge[1:-1] = hashes[1:] != hashes[:-1]
        is_edge[offsets] = True
        edges = np.flatnonzero(is_edge)
        return cls(
            hashes[edges[:-1]],
            np.diff(edges).astype(np.int32),
            np.searchsorted(edges, offsets),
        )
