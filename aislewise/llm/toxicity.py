"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression model over term features and the probabilities of all earlier categories.
Training uses out-of-fold probabilities, so later models learn how reliable earlier ones are on unseen text. The
same out-of-fold probabilities are used to tune each category's decision threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from aislewise.llm.logistic import SparseRows, fit_logistic, sigmoid
from aislewise.llm.tokens import (
    HashCounts,
    Tokens,
    to_list_array,
    apply_text_kernel,
    tokenize,
)
from aislewise.session import materialize, scratch_scope, repartition_if_small

_SHINGLE_WORDS = 5
_BIAS_PENALTY = 1e-3
_CHAIN_FEATURE_PENALTY = 0.1


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. At most ``max_examples`` rows are used, and each model keeps its top ``max_terms`` terms."""

    max_examples: int = 20_000
    max_terms: int = 1000
    folds: int = 4
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class CategoryModel:
    """Model for one category. ``weights`` holds the term weights, the bias, then one weight per earlier category."""

    category: str
    weights: np.ndarray
    threshold: float


@dataclass(frozen=True)
class ClassifierChain:
    terms: np.ndarray
    links: Sequence[CategoryModel]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities for the full text. Null text is treated as empty."""

        def predict(texts: pa.Array) -> pa.Array:
            features = _build_features(_tokenize_texts(texts), self.terms)
            category_probs = []
            for model in self.links:
                category_probs.append(
                    sigmoid(
                        _with_chain_features(features, category_probs).times(
                            model.weights
                        )
                    )
                )
            return pa.StructArray.from_arrays(
                category_probs, [model.category for model in self.links]
            )

        return apply_text_kernel(
            predict,
            f"struct<{', '.join(f'`{model.category}`: double' for model in self.links)}>",
            text,
        )


def classify(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return ``doc_id`` plus a ``<category>_probability`` and a boolean flag per category. Duplicate rows are kept."""
    scored = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", chain.probabilities("text").alias("found")
    )
    columns = []
    for model in chain.links:
        probability = col("found")[model.category]
        columns += [
            probability.alias(f"{model.category}_probability"),
            (probability > model.threshold).alias(model.category),
        ]
    return scored.select("doc_id", *columns)


def drop_flagged(
    docs: DataFrame, chain: ClassifierChain, categories: Sequence[str]
) -> DataFrame:
    """Filter out rows flagged for any of ``categories``. Keeps all columns and requires no shuffle."""
    probabilities = chain.probabilities("text")
    thresholds = {model.category: model.threshold for model in chain.links}
    flags = [probabilities[category] > thresholds[category] for category in categories]
    return docs.filter(~reduce(or_, flags, lit(False)))


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Train a chain, in the order of ``categories``, on rows with ``text`` and a binary label per category.

    A null label excludes the row from that category only. Exact duplicates and most near-duplicates are removed to
    avoid overweighting them or leaking between folds. A category without positive examples flags nothing.
    """
    with scratch_scope():
        sample = materialize(_sample_examples(examples, categories, settings))
        top_terms = _select_top_terms(sample, len(categories), settings)
        vocabulary = np.unique(top_terms["term"].to_numpy())
        folds, labels, features = _collect_training_matrix(
            sample, vocabulary, len(categories)
        )

    out_of_fold_probs, models = [], []
    for category_idx, category in enumerate(categories):
        inputs = _with_chain_features(features, out_of_fold_probs)
        is_labelled = labels[:, category_idx] >= 0
        is_positive = labels[:, category_idx] > 0
        probabilities = np.zeros(len(folds))
        # The last fold is empty, so the final model is trained on all labelled rows.
        for fold in range(settings.folds + 1):
            fold_terms = top_terms.filter(
                (pc.field("category") == category_idx) & (pc.field("fold") == fold)
            )
            scales = np.zeros(len(vocabulary))
            scales[np.searchsorted(vocabulary, fold_terms["term"].to_numpy())] = (
                fold_terms["log_ratio"].to_numpy()
            )
            weights = _fit_category_weights(
                inputs,
                is_positive,
                is_labelled & (folds != fold),
                scales,
                settings.penalty,
            )
            probabilities[folds == fold] = sigmoid(inputs.times(weights))[folds == fold]
        out_of_fold_probs.append(probabilities)
        models.append(
            CategoryModel(
                category,
                weights,
                _find_best_threshold(
                    probabilities[is_labelled], is_positive[is_labelled]
                ),
            )
        )
    return ClassifierChain(vocabulary, models)


def _tokenize_texts(texts: pa.Array) -> Tokens:
    return tokenize(texts, lower=True, marks=True)


def _build_features(tokens: Tokens, vocabulary: np.ndarray) -> SparseRows:
    """Build a sparse document-term matrix. Each value is the square root of the term frequency in percent."""
    columns = (
        pc.index_in(pa.array(tokens.hashes.view(np.int64)), pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    matched = np.flatnonzero(columns >= 0)
    flat_indices, counts = np.unique(
        tokens.owners[matched] * len(vocabulary) + columns[matched], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, len(vocabulary))
    lengths = np.diff(tokens.offsets)
    return SparseRows(
        rows,
        columns,
        np.sqrt(100 * counts / lengths[rows]),
        len(lengths),
        len(vocabulary),
    )


def _with_chain_features(
    features: SparseRows, previous_probs: Sequence[np.ndarray]
) -> SparseRows:
    return features.beside(np.column_stack([np.ones(features.height), *previous_probs]))


def _sample_examples(
    examples: DataFrame, categories: Sequence[str], settings: ChainSettings
) -> DataFrame:
    """Sample rows deduplicated by MinHash (``family``), with ``text``, ``labels`` (-1 if unknown) and ``fold``."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        tokens = _tokenize_texts(texts)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        is_shingle_start = (tokens.left_in_text() >= _SHINGLE_WORDS) | (
            np.diff(tokens.owners, prepend=-1) != 0
        )
        shingles = tokens.ngrams(tokens.hashes, _SHINGLE_WORDS).view(np.int64)
        np.minimum.at(
            min_hashes, tokens.owners[is_shingle_start], shingles[is_shingle_start]
        )
        return pa.array(min_hashes)

    labels = array(
        *[coalesce(col(name).cast("int"), lit(-1)) for name in categories]
    ).alias("labels")
    dedup_key = xxhash64(
        lit(settings.seed), apply_text_kernel(compute_minhash, "bigint", "text")
    ).alias("family")
    keyed_examples = materialize(
        repartition_if_small(examples).select("text", labels, dedup_key)
    )
    row_number = F.row_number().over(
        Window.partitionBy("family").orderBy(xxhash64("text"), desc("labels"))
    )
    sampled_keys = (
        keyed_examples.select("family")
        .distinct()
        .orderBy("family")
        .limit(settings.max_examples)
    )
    deduplicated = (
        keyed_examples.join(broadcast(sampled_keys), "family")
        .withColumn("place", row_number)
        .filter(col("place") == 1)
    )
    return deduplicated.select(
        "family", "text", "labels", pmod("family", lit(settings.folds)).alias("fold")
    )


def _select_top_terms(
    sample: DataFrame, category_count: int, settings: ChainSettings
) -> pa.Table:
    """Select the top terms by chi-square for each ``category`` and held-out ``fold``, using only the training folds.

    ``log_ratio`` is the log ratio of a term's smoothed document frequency in positive versus negative rows.
    """

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        tokens = _tokenize_texts(texts)
        term_counts = HashCounts.of(tokens.hashes, tokens.offsets)
        return to_list_array(term_counts.offsets, term_counts.values)

    model_keys = [
        (category, fold)
        for category in range(category_count)
        for fold in range(settings.folds + 1)
    ]
    count_exprs = [
        count_if((col("fold") != fold) & (col("labels")[category] == label)).alias(
            f"n_{category}_{fold}_{label}"
        )
        for category, fold in model_keys
        for label in (0, 1)
    ]
    totals = sample.agg(*count_exprs).first()

    def build_term_stats(category: int, fold: int) -> Column:
        count_cols = [f"n_{category}_{fold}_{label}" for label in (0, 1)]
        doc_freq = col(count_cols[0]) + col(count_cols[1])
        doc_count = totals[count_cols[0]] + totals[count_cols[1]]
        overall_rate = (doc_freq + 0.5) / (doc_count + 1)
        negative_rate, positive_rate = (
            (col(name) + 0.5) / (totals[name] + 0.5 / overall_rate)
            for name in count_cols
        )
        chi_square = (positive_rate - negative_rate) ** 2 / (
            overall_rate * (1 - overall_rate)
        )
        key_cols = lit(category).alias("category"), lit(fold).alias("fold")
        log_ratio = log(positive_rate / negative_rate).alias("log_ratio")
        return struct(
            *key_cols,
            doc_freq.alias("holders"),
            chi_square.alias("chi_square"),
            log_ratio,
        )

    doc_terms = sample.select(
        "fold",
        "labels",
        explode(
            apply_text_kernel(extract_distinct_terms, "array<bigint>", "text")
        ).alias("term"),
    )
    doc_freqs = (
        doc_terms.groupBy("term")
        .agg(count("*").alias("rows"), *count_exprs)
        .filter(col("rows") > 1)
    )
    scored = doc_freqs.select(
        "term", inline(array(*[build_term_stats(*key) for key in model_keys]))
    )
    rank = F.row_number().over(
        Window.partitionBy("category", "fold").orderBy(desc("chi_square"), "term")
    )
    ranked = scored.filter(col("holders") > 1).withColumn("place", rank)
    return (
        ranked.filter(col("place") <= settings.max_terms)
        .select("category", "fold", "term", "log_ratio")
        .toArrow()
    )


def _collect_training_matrix(
    sample: DataFrame, vocabulary: np.ndarray, category_count: int
) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """Collect the sample's folds, labels and features to the driver. Row count and vocabulary size are bounded."""

    def vectorize(texts: pa.Array) -> pa.Array:
        rows, columns, values, row_count, _ = _build_features(
            _tokenize_texts(texts), vocabulary
        )
        pairs = pa.StructArray.from_arrays([columns, values], ["column", "value"])
        return to_list_array(np.searchsorted(rows, np.arange(row_count + 1)), pairs)

    sparse_row = apply_text_kernel(
        vectorize, "array<struct<column: bigint, value: double>>", "text"
    ).alias("row")
    table = (
        sample.select("family", "fold", "labels", sparse_row)
        .toArrow()
        .sort_by("family")
    )
    rows = pc.list_parent_indices(table["row"]).to_numpy()
    pairs = pc.list_flatten(table["row"])
    columns, values = (
        pc.struct_field(pairs, name).to_numpy() for name in ("column", "value")
    )
    labels = pc.list_flatten(table["labels"]).to_numpy().reshape(-1, category_count)
    return (
        table["fold"].to_numpy(),
        labels,
        SparseRows(rows, columns, values, len(table), len(vocabulary)),
    )


def _fit_category_weights(
    inputs: SparseRows,
    is_positive: np.ndarray,
    train_mask: np.ndarray,
    term_scales: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit with each term scaled by its log ratio (Wang and Manning, 2012), and return weights for unscaled terms."""
    scales = np.concatenate([term_scales, np.ones(inputs.width - len(term_scales))])
    penalties = np.full(inputs.width, _CHAIN_FEATURE_PENALTY)
    penalties[: len(term_scales)], penalties[len(term_scales)] = penalty, _BIAS_PENALTY
    active_entries = np.flatnonzero(
        train_mask[inputs.rows] & (scales[inputs.columns] != 0)
    )
    rows = inputs.rows[active_entries]
    columns = inputs.columns[active_entries]
    scaled = inputs._replace(
        rows=rows,
        columns=columns,
        values=inputs.values[active_entries] * scales[columns],
    )
    return (
        fit_logistic(scaled, is_positive, train_mask.astype(float), penalties) * scales
    )


def _find_best_threshold(probabilities: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the threshold that minimizes held-out errors, as the midpoint between two adjacent probabilities."""
    if not is_positive.any():
        return 1.0
    unique_probs, inverse = np.unique(probabilities, return_inverse=True)
    split_idx = int(
        np.argmax(np.cumsum([0, *np.bincount(inverse, np.where(is_positive, -1, 1))]))
    )
    return float(np.mean([0, *unique_probs, 1][split_idx : split_idx + 2]))
