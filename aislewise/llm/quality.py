"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

A bag-of-hashed-n-grams generative model is fitted to each of the target and raw corpora. A document's importance
weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log weights and taking the
top k samples k documents without replacement, in proportion to their weights.

The features are token unigrams and bigrams, and token-shape bigrams and trigrams. Shapes encode case, digits,
punctuation and repetition, so the models can detect all-caps text or keyword stuffing even in unseen words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    width_bucket,
    xxhash64,
)

from aislewise.llm.corpus import fingerprint_documents
from aislewise.llm.tokens import Tokens, iter_chunks, mix64, apply_text_kernel, tokenize
from aislewise.session import materialize, repartition_if_small

# Number of hash buckets for each feature family (token n-grams and shape n-grams).
NUM_BUCKETS = 1 << 14
# Pseudocount per bucket. Shrinks the target model towards the raw model so that sparse counts have little effect.
SMOOTHING = 20.0

_HISTOGRAM_BINS = 4096
_STEPS_PER_UNIT = 50
_CHARACTER_SHAPES = np.array(
    [
        ord(
            "a"
            if byte >= 0x80 or char.islower()
            else "A" if char.isupper() else "0" if char.isdigit() else char
        )
        for byte, char in ((byte, chr(byte)) for byte in range(256))
    ],
    np.uint64,
)


def _hash_ngrams_to_buckets(texts: pa.Array) -> tuple[Tokens, list[np.ndarray]]:
    """Return the tokens and, for each n-gram type, the bucket of the n-gram starting at each token."""
    tokens = tokenize(texts, lower=False, marks=True)
    first_shape, last_shape = (
        _CHARACTER_SHAPES[tokens.data[idx]] for idx in (tokens.starts, tokens.ends - 1)
    )
    is_repeated = (tokens.hashes == np.roll(tokens.hashes, -1)) & (
        tokens.left_in_text() > 1
    )
    shapes = mix64(first_shape << 9 | last_shape << 1 | is_repeated)
    token_buckets = [
        tokens.hashes % NUM_BUCKETS,
        tokens.ngrams(tokens.hashes, 2) % NUM_BUCKETS,
    ]
    shape_buckets = [
        tokens.ngrams(shapes, length) % NUM_BUCKETS + NUM_BUCKETS for length in (2, 3)
    ]
    return tokens, [buckets.view(np.int64) for buckets in token_buckets + shape_buckets]


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count the n-grams in ``text`` per hash bucket. Each partition emits one batch of partial counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_BUCKETS, np.int64)
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                counts += np.bincount(
                    np.concatenate(_hash_ngrams_to_buckets(texts)[1]),
                    minlength=len(counts),
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "ngrams": counts[counts > 0]}
        )

    partial_df = repartition_if_small(docs.select("text")).mapInArrow(
        count_partition, "bucket bigint, ngrams bigint"
    )
    totals = partial_df.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["ngrams"].to_numpy(), 2 * NUM_BUCKETS
    ).astype(np.float64)


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to raw probability."""

    log_ratios: np.ndarray

    @classmethod
    def from_counts(cls, target: np.ndarray, raw: np.ndarray) -> ImportanceModel:
        """Scale raw counts to the target total and smooth both. If either is all zero, all weights are equal."""
        expected = raw * target.sum() / raw.sum() if raw.any() else target
        return cls(np.log((target + SMOOTHING) / (expected + SMOOTHING)))

    def log_weight(self, text: Column | str) -> Column:
        """Return the log importance weight of each text, or 0 if it is null or has no tokens."""

        def score_texts(texts: pa.Array) -> pa.Array:
            tokens, features = _hash_ngrams_to_buckets(texts)
            return pa.array(
                tokens.sum_by_text(
                    sum(self.log_ratios[buckets] for buckets in features)
                )
            )

        return apply_text_kernel(score_texts, "double", text)


def _gumbel_key(log_weight: Column, seed: int) -> Column:
    """Add Gumbel noise to the log weight, derived only from the seed and id so that task retries are deterministic."""
    uniform = (
        shiftrightunsigned(xxhash64(lit("gumbel"), lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    return log_weight - log(-log(uniform))


def _kth_largest_key(df: DataFrame, k: int) -> float:
    """Find the exact k-th largest ``key`` by iteratively narrowing a histogram, avoiding a sort.

    Return +inf if ``k`` is not positive and -inf if it exceeds the row count.
    """
    low, high, count = df.agg(F.min("key"), F.max("key"), F.count("*")).first()
    if not 0 < k <= count:
        return math.inf if k <= 0 else -math.inf
    while low < high:
        bin_id = width_bucket("key", lit(low), lit(high), lit(_HISTOGRAM_BINS))
        in_range_df = df.filter(col("key").between(low, high))
        bins = (
            in_range_df.groupBy(bin_id)
            .agg(F.min("key"), F.max("key"), F.count("*"))
            .collect()
        )
        for _, low, high, count in sorted(bins, reverse=True):
            if k <= count:
                break
            k -= count
    return low


def gumbel_top_k(weighted_df: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a Gumbel ``key`` from ``doc_id`` and ``log_weight``, and flag the top k rows with ``keep``, including ties."""
    keyed_df = weighted_df.withColumn("key", _gumbel_key(col("log_weight"), seed))
    return keyed_df.withColumn("keep", col("key") >= _kth_largest_key(keyed_df, k))


def _find_key_threshold(
    examples: DataFrame, model: ImportanceModel, seed: int
) -> float:
    """Return the key threshold that misclassifies the fewest examples, midway between the two adjacent bins."""
    weighted_df = repartition_if_small(examples).withColumn(
        "log_weight", model.log_weight("text")
    )
    bin_id = F.round(asinh(_gumbel_key(col("log_weight"), seed)) * _STEPS_PER_UNIT)
    bins = sorted(
        weighted_df.groupBy(bin_id)
        .agg(count_if(~col("good")) - count_if("good"))
        .collect()
    )
    split_idx = int(np.argmax(np.cumsum([0, *(gain for _, gain in bins)])))
    if split_idx in (0, len(bins)):
        return -math.inf
    return math.sinh(
        (bins[split_idx - 1][0] + bins[split_idx][0]) / 2 / _STEPS_PER_UNIT
    )


def _filter_labelled(examples: DataFrame) -> DataFrame:
    return examples.select("doc_id", "text", "good").dropna(subset="good")


def _fit_importance_model(docs: DataFrame, examples: DataFrame) -> ImportanceModel:
    target_counts = count_ngrams(examples.filter("good"))
    other_counts = count_ngrams(
        docs.select("text").union(examples.filter(~col("good")).select("text"))
    )
    return ImportanceModel.from_counts(target_counts, target_counts + other_counts)


def resample(
    docs: DataFrame, examples: DataFrame, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``log_weight``, ``key`` and ``keep`` (true if sampled) for each row of ``docs``.

    ``examples`` has ``doc_id``, ``text`` and the boolean label ``good``. Good examples form the target corpus. The raw
    model is fitted on ``docs`` and all labelled examples, so it covers every n-gram that is scored. If ``size`` is
    omitted, the cutoff is the key that best separates good from bad examples; if either label is missing, every
    document is kept.

    Null or empty text has a neutral log weight of 0. Duplicate rows are each counted and get the same ``keep`` value.
    """
    model = _fit_importance_model(docs, _filter_labelled(examples))
    weighted_df = materialize(
        fingerprint_documents(docs).select(
            "doc_id", "digest", model.log_weight("text").alias("log_weight")
        )
    )
    if size is None:
        threshold = _find_key_threshold(_filter_labelled(examples), model, seed)
        size = weighted_df.filter(
            _gumbel_key(col("log_weight"), seed) >= threshold
        ).count()
    return gumbel_top_k(weighted_df, size, seed)


def filter_resampled(
    docs: DataFrame, examples: DataFrame, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`resample` selects, with all their columns.

    The top k rows are those at or above the lowest sampled key, so a filter is enough. Joining the ``keep`` flags back
    would shuffle all texts once the flags are too large to broadcast.
    """
    model = _fit_importance_model(docs, _filter_labelled(examples))
    key = _gumbel_key(model.log_weight("text"), seed)
    if size is None:
        return docs.filter(
            key >= _find_key_threshold(_filter_labelled(examples), model, seed)
        )
    return docs.filter(
        key >= _kth_largest_key(materialize(docs.select(key.alias("key"))), size)
    )
