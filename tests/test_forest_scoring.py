"""Tests for random forest training and both scoring paths, using a small synthetic dataset."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_contains, col

from aislewise.ml import recommend, reorder_model
from aislewise.ml.block_scoring import Leaves, rank_blocks
from aislewise.ml.features import BASE_FEATURES
from aislewise.ml.reorder_model import ReorderModel, TrainingSettings
from aislewise.schemas import REQUEST_SCHEMA
from aislewise.sources.folders import Folder
from tests.support import utc_time, get_query_plan, collect_sorted_rows, table

PROFILES_SCHEMA = (
    "user_id long, order_count long, weighted_basket double, reorder_pct double,"
    " departments array<string>, top_products array<string>"
)
PRODUCTS_SCHEMA = "product_id long, product_name string, department string, line_count long, avg_cart_position double"


@pytest.fixture(scope="module")
def shop(spark):
    profiles = [
        (n, n % 7, n / 9, n / 2, ["dairy"], [f"p{n % 11 + 3 * k}" for k in range(5)])
        for n in range(120)
    ]
    products = [(n, f"p{n}", "dairy", 100 - n, n % 4 + 1.0) for n in range(40)]
    return table(spark, profiles, PROFILES_SCHEMA), table(
        spark, products, PRODUCTS_SCHEMA
    )


@pytest.fixture(scope="module")
def training(shop):
    return reorder_model.train(*shop, TrainingSettings(trees=7, rows_per_leaf=2))


@pytest.fixture(scope="module")
def loaded(spark, training, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("model")))
    training.model.save(folder)
    return ReorderModel.load(folder)


def test_caching_node_ids_does_not_change_scores(shop, training, monkeypatch):
    original_cls = reorder_model.RandomForestClassifier
    monkeypatch.setattr(
        reorder_model,
        "RandomForestClassifier",
        lambda **kwargs: original_cls(**kwargs).setCacheNodeIds(False),
    )
    uncached_training = reorder_model.train(
        *shop, TrainingSettings(trees=7, rows_per_leaf=2)
    )
    assert training.model.forest.getCacheNodeIds()
    assert collect_sorted_rows(training.examples) == collect_sorted_rows(
        uncached_training.examples
    )


def test_serve_requests_returns_ranked_products_without_collect_list(
    spark, shop, loaded
):
    profiles_df, products_df = shop
    responses_df = recommend.serve_requests(
        table(spark, [(1, utc_time("05-01 00:00:00"), "3", 6)], REQUEST_SCHEMA),
        loaded,
        *shop,
    )
    pairs_df = profiles_df.filter("user_id = 3").join(
        products_df.withColumnRenamed("line_count", "product_lines")
    )
    scored_df = loaded.score(
        pairs_df.filter(~array_contains("top_products", col("product_name")))
    )
    top_rows = sorted(
        collect_sorted_rows(scored_df, "product_id", "probability"),
        key=lambda row: -round(row[1], 10),
    )[:6]
    assert collect_sorted_rows(responses_df, "product_ids") == [
        ([product for product, _ in top_rows],)
    ]
    assert "collect_list" not in get_query_plan(responses_df)


def test_loaded_model_batch_scores_match_fitted_model(spark, training, loaded):
    features_df = training.examples.select(*BASE_FEATURES)
    input_df = features_df.union(
        spark.createDataFrame(
            [(None,) * 5, (float("nan"),) * 5], features_df.schema.toNullable()
        )
    )
    batch_scored_df, row_scored_df = (
        model.as_trained().score(input_df) for model in (loaded, training.model)
    )
    assert collect_sorted_rows(batch_scored_df.fillna(-1)) == collect_sorted_rows(
        row_scored_df.fillna(-1)
    )
    assert "ArrowEvalPython" in get_query_plan(batch_scored_df)


def test_rows_in_same_threshold_bin_are_scored_once():
    lower_bounds = {
        "order_count": np.array([-np.inf, 2, 2]),
        "product_lines": np.array([-np.inf, -np.inf, 5]),
    }
    upper_bounds = {
        "order_count": np.array([2, np.inf, np.inf]),
        "product_lines": np.array([np.inf, 5, np.inf]),
    }
    leaves = Leaves(lower_bounds, upper_bounds, np.array([0.25, 0.5, 1]), tree_count=1)
    customers, products = (
        pa.StructArray.from_arrays([np.arange(9.0)], [name]) for name in lower_bounds
    )
    assert (
        leaves.probabilities(customers, products).tolist()
        == [[0.25] * 9] * 3 + [[0.5] * 6 + [1] * 3] * 6
    )
    assert [len(leaves.reached(rows)[0]) for rows in (customers, products)] == [2, 2]


def test_ties_are_broken_by_product_id_without_sorting_all_pairs():
    bounds = (
        {name: np.array([bound]) for name in ("order_count", "product_lines")}
        for bound in (-np.inf, np.inf)
    )
    leaves = Leaves(*bounds, np.array([0.5]), tree_count=1)
    customers = [
        {"user_id": n, "order_count": 1.0, "top_products": ["p1", "elsewhere"]}
        for n in range(200)
    ]
    pool = [
        {"product_id": n, "product_name": f"p{n // 2}", "product_lines": 1.0}
        for n in reversed(range(1000))
    ]
    block = pa.record_batch({"customers": [customers], "pool": [pool]})
    tracemalloc.start()
    try:
        (ranked,) = rank_blocks([block], leaves, length=5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert collect_sorted_rows(ranked) == [
        (n, [0, 1, 4, 5, 6], [0.5] * 5) for n in range(200)
    ]
    score_matrix_bytes = len(customers) * len(pool) * 8
    assert peak_bytes < 2 * score_matrix_bytes
