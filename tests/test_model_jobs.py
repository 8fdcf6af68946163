"""Tests for the reorder model jobs on edge-case tables, checked against each other and against brute-force results."""

import statistics
from collections import Counter, defaultdict

import pytest

from aislewise.errors import MissingDataError
from aislewise.ml.features import FEATURES
from aislewise.ml.reorder_model import TrainingSettings
from aislewise.plans import (
    recommendations,
    recommendations_sql,
    training,
    training_sql,
    workflows,
)
from aislewise.sources.folders import Folder
from aislewise.sources.mart_store import MART_KEYS
from aislewise.sources.tables import Tables
from aislewise.warehouse import Warehouse
from tests.odd_tables import make_edge_case_facts, make_edge_case_tables, write_tables
from tests.support import collect_records, collect_sorted_rows, run_sql

# The dataset has fewer than 100 examples, so the minimum leaf size must be small for the trees to split at all.
SETTINGS = TrainingSettings(trees=5, rows_per_leaf=2)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), make_edge_case_tables())


@pytest.fixture(scope="module")
def trained(spark, tables, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("out"))
    Warehouse(Folder(spark, output_dir)).marts.refresh(Tables(spark, tables).facts())
    return (
        output_dir,
        collect_records(
            training.train_reorder_model(spark, tables, SETTINGS, output_dir)
        )[0],
    )


@pytest.fixture(scope="module")
def lists(spark, tables, trained):
    recs_by_user = defaultdict(list)
    for row in collect_sorted_rows(
        recommendations.recommend_top_n(spark, tables, 20, trained[0])
    ):
        recs_by_user[row[0]].append((row[2], row[6]))
    return recs_by_user


def test_report_metrics_match_holdout_scores(spark, tables, trained):
    report = trained[1]
    scores = collect_sorted_rows(
        training.reorder_holdout_scores(spark, tables, SETTINGS),
        "label",
        "probability",
        "cell",
    )
    assert all(
        cell == "ft"[label == (score > 0.5)] + "np"[score > 0.5]
        for label, score, cell in scores
    )
    cell_counts = dict(
        collect_sorted_rows(
            training.confusion_matrix(spark, tables, SETTINGS), "cell", "example_count"
        )
    )
    assert (
        Counter(cell_counts) == Counter(cell for *_, cell in scores)
        and cell_counts.items() <= report.items()
    )
    concordance = [
        (a > b) + (a == b) / 2 for x, a, _ in scores for y, b, _ in scores if x > y
    ]
    assert report["test_auc"] == pytest.approx(statistics.mean(concordance))


def test_feature_importance_returns_five_distinct_features(spark, tables):
    names = {
        name
        for _, name, _ in collect_sorted_rows(
            training.feature_importance(spark, tables, SETTINGS)
        )
    }
    assert len(names) == 5 and names < set(FEATURES)


def test_model_roundtrip_preserves_scores(spark, tables):
    rows = collect_sorted_rows(training.model_roundtrip(spark, tables, SETTINGS))
    positives = run_sql(training_sql.POSITIVE_EXAMPLES, tables)
    assert [row[:2] for row in rows] == collect_sorted_rows(
        positives, "user_id", "product_id"
    )
    assert all(row[3:] == (row[2], 9, list(FEATURES)) for row in rows)


def test_all_purchased_pairs_are_scored_consistently_with_recommendations(
    spark, tables, trained, lists
):
    scores = collect_sorted_rows(
        recommendations.score_reorder(spark, tables, out=trained[0])
    )
    line_counts = Counter(row["product_id"] for row in make_edge_case_facts())
    pairs = sorted(
        {(row["user_id"], row["product_id"]) for row in make_edge_case_facts()}
    )
    assert [row[:3] for row in scores] == [
        (user, product, line_counts[product] / 50_000) for user, product in pairs
    ]
    assert len({row[3] for row in scores}) > 1
    for user, product, _, probability in scores:
        assert 0 <= probability <= 1 and dict(lists[user]).get(
            product, probability
        ) == pytest.approx(probability)


def test_recommendations_contain_only_candidates_and_are_graded_on_top_ten(
    spark, tables, trained, lists
):
    candidates = collect_sorted_rows(
        run_sql(recommendations_sql.RECOMMENDATION_CANDIDATES, tables),
        "user_id",
        "product_id",
    )
    assert {(user, product) for user in lists for product, _ in lists[user]} <= set(
        candidates
    )
    actual_means = collect_sorted_rows(
        recommendations.recommendation_quality(spark, tables, trained[0]),
        "user_id",
        "mean_score",
    )
    expected_means = {
        user: statistics.mean(score for _, score in lists[user][:10])
        for user, _ in candidates
    }
    assert dict(actual_means) == pytest.approx(expected_means)


def test_responses_are_prefixes_of_customer_recommendations(
    spark, tables, trained, lists
):
    responses = collect_sorted_rows(
        recommendations.serve_recommendation_requests(spark, tables, trained[0])
    )
    statuses = [
        "ok",
        "ok",
        "ok",
        "not_found",
        "ok",
        "not_found",
        "empty",
        "empty",
        *["invalid"] * 5,
    ]
    assert [row[1] for row in responses] == statuses
    assert [row[3] for row in responses if row[1] == "ok"] == [10, 5, 12, 10]
    for _, _, user, count, product_ids, probabilities in responses:
        assert list(zip(product_ids, probabilities)) == lists.get(user, [])[:count]


def test_model_jobs_do_not_modify_live_marts_or_train_implicitly(spark, tables, folder):
    workflows.topic_to_marts(spark, tables, folder.path)
    with pytest.raises(MissingDataError):
        recommendations.recommend_top_n(spark, tables, out=folder.path)
    training.train_reorder_model(spark, tables, SETTINGS, folder.path)
    recommendations.recommend_top_n(spark, tables, out=folder.path)
    warehouse = Warehouse(folder)
    totals = {
        warehouse.marts.read(mart).agg({"line_count": "sum"}).first()[0]
        for mart in MART_KEYS
    }
    assert totals == {warehouse.facts.read().count()} != {len(make_edge_case_facts())}
    assert (
        collect_sorted_rows(warehouse.marts.row_counts(), "stale_count") == [(0,)] * 4
    )
