"""Tests for reorder model training, persistence and serving. Recommendations are checked against brute-force scoring."""

from collections import defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import avg, count

from aislewise.errors import InvalidDataError, MissingDataError
from aislewise.ml import candidates, recommend, reorder_model
from aislewise.ml.features import FEATURES, with_base_features
from aislewise.ml.reorder_model import ReorderModel, TrainingSettings
from aislewise.plans import training
from aislewise.schemas import REQUEST_SCHEMA
from aislewise.sources.versions import VersionStore
from aislewise.streaming.serving import RecommendationServer
from tests.odd_tables import write_tables
from tests.support import (
    IncrementalFileSource,
    assert_same_rows,
    utc_time,
    data_dir,
    make_fact,
    delete_last_commit,
    collect_records,
    collect_sorted_rows,
    table,
)

FAST_SETTINGS = TrainingSettings(trees=3, depth=3)


@pytest.fixture(scope="module")
def warehouse(spark):
    return training.prepare_warehouse_with_model_marts(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def trained(warehouse):
    return warehouse.train_reorder_model()


@pytest.fixture(scope="module")
def model(warehouse, trained):
    return warehouse.reorder_model()


@pytest.fixture(scope="module")
def best_twenty(warehouse, model):
    """Return each customer's top 20 (probability, product_id) pairs by scoring every candidate with MLlib."""
    marts = warehouse.model_marts()
    scored_df = model.score(
        with_base_features(candidates.generate_candidates(*marts), *marts)
    )
    scored_df = (
        scored_df.select("user_id", "probability", "product_id")
        .toArrow()
        .to_pandas()
        .round(11)
    )
    top_df = (
        scored_df.sort_values(["probability", "product_id"], ascending=[False, True])
        .groupby("user_id")
        .head(20)
    )
    recs_by_user = defaultdict(list)
    for user_id, probability, product_id in top_df.itertuples(index=False):
        recs_by_user[user_id].append(
            (pytest.approx(probability, abs=1e-10), product_id)
        )
    return recs_by_user


def test_model_meets_quality_thresholds_on_holdout_set(trained):
    (report,) = collect_records(trained.report)
    assert report["test_auc"] > 0.8 and report["test_accuracy"] > 0.8
    assert (
        sum(report[cell] for cell in ("tn", "fp", "fn", "tp"))
        == report["test_count"]
        == trained.held_out().count()
    )
    assert abs(report["fn"] + report["tp"] - report["positive_count"] / 5) < 1


def test_scaling_is_fitted_on_training_split_only(trained):
    mean = (
        trained.examples.where("split_name = 'train'")
        .agg(avg("product_lines"))
        .first()[0]
    )
    assert trained.model.scaling.means["product_lines"] == pytest.approx(mean)


def test_product_feature_has_highest_importance(spark, trained):
    ranks, names, importances = zip(
        *collect_sorted_rows(trained.model.top_features(spark))
    )
    assert (
        ranks == (1, 2, 3, 4, 5)
        and 5 / 9 <= sum(importances) <= 1
        and list(importances) == sorted(importances, reverse=True)
    )
    assert names[0] in (
        "product_lines",
        "avg_cart_position",
        "popularity_ratio",
        "product_popularity_score",
    )


def test_loaded_model_reproduces_scores(trained, model):
    rescored_df = model.as_trained().score(trained.examples.drop("probability"))
    assert_same_rows(rescored_df, trained.examples)
    assert model.metadata == trained.model.metadata and model.metadata[
        "feature_names"
    ] == list(FEATURES)


def test_load_raises_on_missing_model_or_artifact(folder):
    with pytest.raises(MissingDataError, match="nothing is stored"):
        ReorderModel.load(folder)
    VersionStore(folder).publish_notes({})
    with pytest.raises(MissingDataError, match="scaling.json"):
        ReorderModel.load(folder)


def test_training_is_deterministic_regardless_of_partitioning(spark, warehouse):
    spark.range(1).observe(Observation(), count("*")).collect()
    settings = TrainingSettings(trees=3, depth=4, customers=200)
    marts = warehouse.model_marts()
    first, second = (
        reorder_model.train(*[mart.repartition(n) for mart in marts], settings)
        for n in (1, 5)
    )
    assert_same_rows(first.examples, second.examples)
    assert first.examples.select("user_id").distinct().count() == 200


def test_recommendations_are_top_scoring_candidates(
    warehouse, best_twenty, monkeypatch
):
    monkeypatch.setattr(candidates, "CUSTOMERS_PER_BLOCK", 4)
    recs_df = warehouse.recommend(length=7)
    expected = [
        (user, index + 1, *best_twenty[user][index])
        for user in sorted(best_twenty)
        for index in range(7)
    ]
    assert (
        collect_sorted_rows(recs_df, "user_id", "rec_rank", "probability", "product_id")
        == expected
    )
    product_cols = ["product_id", "product_name", "department", "aisle"]
    mart_rows = collect_sorted_rows(
        warehouse.marts.read("product_stats"),
        *product_cols,
        "line_count",
        "reorder_pct"
    )
    assert set(
        collect_sorted_rows(
            recs_df, *product_cols, "product_lines", "product_reorder_pct"
        )
    ) <= set(mart_rows)


def test_single_customer_recommendations_match_brute_force(warehouse, best_twenty):
    recs = collect_sorted_rows(
        warehouse.recommend_for(7, length=20), "rec_rank", "probability", "product_id"
    )
    assert [row[1:] for row in recs] == best_twenty[7]
    with pytest.raises(MissingDataError, match="customer -1"):
        warehouse.recommend_for(-1)


def test_recommend_rejects_out_of_range_length(warehouse, model):
    with pytest.raises(InvalidDataError):
        recommend.recommend(model, *warehouse.model_marts(), length=21)


def test_requests_are_served_exactly_once_across_restart(
    folder, warehouse, model, best_twenty
):
    feed = IncrementalFileSource(folder / "requests", REQUEST_SCHEMA)
    payloads = [
        ("7", None),
        (" +007 ", 99),
        (None, 5),
        ("", 5),
        ("7", 1),
        (" ", 5),
        ("7.0", 5),
        ("-7", 5),
    ]
    requests = [
        (request_id, utc_time("05-01 00:00:00"), *payload)
        for request_id, payload in enumerate(payloads)
    ]
    for batch in (requests[:5], requests[5:]):
        feed.add(batch)
        server = RecommendationServer(folder / "job", model, warehouse.marts)
        server.start(feed.stream()).awaitTermination()
        delete_last_commit(folder / "job")

    def make_ok_response(length):
        probabilities, product_ids = map(list, zip(*best_twenty[7][:length]))
        return "ok", 7, length, product_ids, probabilities

    empty, invalid, not_found = (
        (*status_and_user, 0, [], [])
        for status_and_user in (("empty", None), ("invalid", None), ("not_found", -7))
    )
    expected = [
        make_ok_response(10),
        make_ok_response(20),
        empty,
        empty,
        make_ok_response(5),
        invalid,
        invalid,
        not_found,
    ]
    assert [row[1:] for row in collect_sorted_rows(server.read())] == expected


def test_recommendations_are_graded_by_mean_score(spark):
    scores = [(1, 0.25), (1, 0.75), (2, 0.3), *[(3, 0.9299345922115902)] * 10]
    assert collect_sorted_rows(
        recommend.grade_lists(table(spark, scores, "user_id long, probability double"))
    ) == [
        (1, 2, 0.5, 0.75, 0.25, "medium"),
        (2, 1, 0.3, 0.3, 0.3, "poor"),
        (3, 10, *[0.9299345922115902] * 3, "good"),
    ]


def test_model_without_positive_examples_still_recommends_available_candidates(
    spark, tmp_path
):
    facts = [make_fact(user_id=n, product_id=n, product_name=str(n)) for n in range(3)]
    warehouse = training.prepare_warehouse_with_model_marts(
        spark, write_tables(tmp_path, {"order_facts": facts})
    )
    assert warehouse.train_reorder_model(FAST_SETTINGS).report.first().test_auc is None
    recs = collect_sorted_rows(
        warehouse.recommend(), "user_id", "product_id", "probability"
    )
    assert recs == [
        (user, product, 0)
        for user in range(3)
        for product in range(3)
        if user != product
    ]
