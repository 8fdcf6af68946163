"""ProbMinHash signatures (Ertl, 2020) of weighted word shingles, and the probability Jaccard index they estimate."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from aislewise.llm.tokens import (
    GOLDEN_RATIO,
    HashCounts,
    to_list_array,
    mix64,
    offsets_to_parent_indices,
    tokenize,
)

PROFILE_SCHEMA = (
    "struct<signature: binary, shingles: array<bigint>, weights: array<double>>"
)

# Skip verification if a pair's estimated similarity is more than this many standard errors below the threshold.
_MARGIN = 4.5
# Floating-point tolerance for comparing sums of weights with a threshold.
ROUNDING_TOLERANCE = 1e-9

Share = TypeVar("Share", np.ndarray, Column)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold, shingling and LSH banding settings for near-duplicate detection.

    Words are lower-cased. A shingle that occurs n times has weight 1 + ln n, so one repeated line cannot dominate a
    text. A text shorter than ``shingle_words`` is treated as a single shingle. With the default bands, the false
    negative rate is about 1 in 15,000 at similarity 0.8 and one in millions at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6

    @property
    def registers(self) -> int:
        return self.bands * self.band_size

    def shingles(self, texts: pa.Array) -> tuple[HashCounts, np.ndarray]:
        """Return each text's shingles and their weights, normalized to sum to 1 per text."""
        words = tokenize(texts, lower=True, marks=False)
        is_first_word = np.diff(words.owners, prepend=-1) != 0
        starts = np.flatnonzero(
            is_first_word | (words.left_in_text() >= self.shingle_words)
        )
        bags = HashCounts.of(
            words.ngrams(words.hashes, self.shingle_words)[starts],
            np.searchsorted(starts, words.offsets),
        )
        text_idx = offsets_to_parent_indices(bags.offsets)
        weights = 1 + np.log(bags.counts)
        return bags, weights / np.bincount(text_idx, weights)[text_idx]

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's signature (one byte per register), or null for a text without words."""
        return self._sign(*self.shingles(texts))

    def profiles(self, texts: pa.Array) -> pa.Array:
        """Return the signature, shingles and weights needed to verify each text, as ``PROFILE_SCHEMA`` structs."""
        bags, weights = self.shingles(texts)
        fields = [
            self._sign(bags, weights),
            to_list_array(bags.offsets, bags.values),
            to_list_array(bags.offsets, weights),
        ]
        return pa.StructArray.from_arrays(fields, ["signature", "shingles", "weights"])

    def allows(self, a: Share, b: Share) -> Share:
        """Check whether two texts can reach the threshold given shared-shingle weights of at most ``a`` and ``b``.

        The similarity is bounded above by 1 / (1 / a + 1 / b - 1).
        """
        return a * b >= (self.threshold - ROUNDING_TOLERANCE) * (a + b - a * b)

    def worth_verifying(
        self, signature: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the indices of ``candidates`` that share a band with ``signature`` and match in enough registers."""
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.registers)
        matches = candidates == signature
        indices = np.flatnonzero(
            np.count_nonzero(matches, axis=1)
            >= (self.threshold - _MARGIN * std_error) * self.registers
        )
        return indices[
            matches[indices]
            .reshape(-1, self.bands, self.band_size)
            .all(axis=2)
            .any(axis=1)
        ]

    def _sign(self, bags: HashCounts, weights: np.ndarray) -> pa.Array:
        """Compute ProbMinHash signatures from weighted shingles.

        Each shingle generates Poisson arrivals at random registers, at a rate equal to its weight, and each register
        keeps its earliest arrival. A shingle stops once its arrival time exceeds every register's minimum, so a text
        with n shingles and m registers costs about O(n + m log m) instead of O(n * m).
        """
        text_idx = offsets_to_parent_indices(bags.offsets)
        state = bags.values.view(np.uint64)
        elapsed = np.zeros(len(weights))
        # Positive doubles sort like their bits, so one minimum tracks both the time and the hash in its low byte.
        earliest = np.full((len(bags.offsets) - 1, self.registers), np.inf).view(
            np.uint64
        )
        num_arrivals = 1
        while len(text_idx):
            states = (
                state[:, None]
                + np.arange(1, num_arrivals + 1, dtype=np.uint64) * GOLDEN_RATIO
            )
            random_bits = mix64(states)
            wait_times = -np.log(((random_bits >> 32) + 0.5) * 2.0**-32)
            times = elapsed[:, None] + np.cumsum(wait_times, axis=1) / weights[:, None]
            register = (((random_bits >> 8) & 0xFFFFFF) * self.registers >> 24).view(
                np.int64
            )
            packed = (times.view(np.uint64) >> 8 << 8) | (random_bits & 0xFF)
            np.minimum.at(
                earliest.ravel(),
                (text_idx[:, None] * self.registers + register).ravel(),
                packed.ravel(),
            )
            active = np.flatnonzero(packed[:, -1] < earliest.max(axis=1)[text_idx])
            text_idx = text_idx[active]
            weights = weights[active]
            state = states[active, -1]
            elapsed = times[active, -1]
            num_arrivals *= 2
        rows = zip(earliest.astype(np.uint8), np.diff(bags.offsets))
        return pa.array(
            [row.tobytes() if size else None for row, size in rows], pa.binary()
        )

    def reaches_threshold(
        self, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
    ) -> bool:
        """Check whether the exact similarity of two (sorted shingles, weights) pairs meets the threshold."""
        left_idx = np.searchsorted(left[0], right[0]).clip(max=len(left[0]) - 1)
        is_shared = left[0][left_idx] == right[0]
        x = left[1][left_idx[is_shared]]
        y = right[1][is_shared]
        return (
            self.allows(x.sum(), y.sum())
            and probability_jaccard(x, y) >= self.threshold - ROUNDING_TOLERANCE
        )


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the probability Jaccard index: the sum over shared i of 1 / sum_j max(x[j] / x[i], y[j] / y[i]).

    ``x`` and ``y`` hold the probabilities of the shared elements, while j ranges over all elements. When sorted by
    x / y, the maximum is the y term before i and the x term from i onward, so cumulative sums replace the inner loop.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix = 1 - (np.cumsum(x) - x)
    y_prefix = 1 - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_suffix / x + y_prefix / y)))
