import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aislewise.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from aislewise.llm.probminhash import SimilaritySettings, probability_jaccard
from tests.llm.support import (
    WORDS,
    reference_connected_components,
    make_documents,
    edge_case_documents,
    random_text,
)
from tests.support import collect_sorted_rows


def shingle_weights(text):
    words = text.lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    total = sum(1 + math.log(count) for count in counts.values())
    return {shingle: (1 + math.log(count)) / total for shingle, count in counts.items()}


def reference_similarity(left, right):
    shared = left.keys() & right.keys()
    if not shared:
        return 0
    x, y = np.array(
        [[left.get(shingle, 0), right.get(shingle, 0)] for shingle in left | right]
    ).T
    return sum(
        1 / np.maximum(x / left[shingle], y / right[shingle]).sum()
        for shingle in shared
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Exact duplicates, variants above and below the threshold, a chain of successive edits, and texts sharing a passage."""
    rng = random.Random(4)
    base = random_text(rng, 120)
    passage = random_text(rng, 70)
    chain = [random_text(rng, 100)]
    for _ in range(14):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    variants = [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(50)]
    texts = (
        [base] * 20
        + [base.upper()]
        + variants
        + [apply_random_edits(rng, text, 1) for text in variants[:15]]
        + chain
    )
    texts += [f"{passage} {random_text(rng, rng.randint(1, 60))}" for _ in range(40)]
    texts += [random_text(rng, rng.randint(1, 80)) for _ in range(20)]
    rng.shuffle(texts)
    weights = list(enumerate(map(shingle_weights, texts)))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(weights, 2)
        if reference_similarity(x, y) >= 0.8 - 1e-9
    ]
    return texts, reference_connected_components(edges)


def test_signatures_approximate_probability_jaccard_and_verification_is_exact():
    rng = random.Random(5)
    settings = SimilaritySettings(bands=500)
    phrase = random_text(rng, 6)
    suffix = random_text(rng, 20)
    pairs = [
        (f"{phrase} " * 40 + suffix, f"{phrase} " * 2 + suffix),
        (suffix, apply_random_edits(rng, suffix, 1)),
        (phrase, suffix),
        ("a", "A"),
    ]
    for pair in pairs:
        left, right = map(shingle_weights, pair)
        exact = reference_similarity(left, right)
        x, y = (
            np.array([weights[shingle] for shingle in left if shingle in right])
            for weights in (left, right)
        )
        assert probability_jaccard(x, y) == pytest.approx(exact)
        a, b = (
            np.frombuffer(row, np.uint8)
            for row in settings.signatures(pa.array(pair)).to_pylist()
        )
        assert np.mean(a == b) == pytest.approx(exact, abs=0.03)


def test_shared_weight_bound_has_no_false_negatives():
    rng = np.random.default_rng(0)
    for _ in range(2000):
        x, y = rng.dirichlet(np.ones(rng.integers(2, 9)), size=2)[:, 1:]
        assert SimilaritySettings(threshold=probability_jaccard(x, y)).allows(
            x.sum(), y.sum()
        )


@pytest.mark.parametrize("tile_texts", [1000, 6])
def test_classes_match_brute_force_comparison(spark, corpus, tile_texts):
    texts, component_ids = corpus
    classes_df = near_duplicate_classes(
        make_documents(spark, texts), tile_texts=tile_texts
    )
    expected = [
        (n, component_ids.get(n, n), component_ids.get(n, n) == n)
        for n in range(len(texts))
    ]
    assert collect_sorted_rows(classes_df, "doc_id", "class_id", "keep") == expected


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs_df = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and set(
        collect_sorted_rows(deduplicated_df)
    ) <= set(collect_sorted_rows(docs_df))
    assert [doc_id for doc_id, in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        -(2**63),
        1,
        3,
        4,
        5,
        5,
        None,
        None,
    ]
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()
