"""Scoring and recommendation jobs that use the marts and the reorder model in the warehouse at ``out``.

Jobs raise an error if either is missing. If ``out`` is omitted, both are first built in a temporary folder.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from aislewise.ml.candidates import (
    DEFAULT_POOL_SETTINGS,
    PoolSettings,
    generate_candidates,
)
from aislewise.ml.features import with_base_features
from aislewise.ml.recommend import grade_lists
from aislewise.ml.reorder_model import SERVING_POPULARITY_DIVISOR
from aislewise.operators import marts
from aislewise.operators.requests import USUAL_LIST
from aislewise.plans.training import prepare_warehouse_with_model_marts
from aislewise.session import materialize_concurrently, tasks_sized_for
from aislewise.sources.tables import Tables
from aislewise.streaming.serving import RecommendationServer
from aislewise.warehouse import Warehouse


def _prepare_warehouse_with_model(
    spark: SparkSession, data_dir: str, out: str | None
) -> Warehouse:
    warehouse = prepare_warehouse_with_model_marts(spark, data_dir, out)
    if not out:
        warehouse.train_reorder_model()
    return warehouse


def recommendation_candidates(
    spark: SparkSession, data_dir: str, rules: PoolSettings = DEFAULT_POOL_SETTINGS
) -> DataFrame:
    """Generate candidates per customer: best sellers in their top departments, excluding their favourites."""
    facts = Tables(spark, data_dir).facts()
    products = marts.product_stats(facts).select(
        "product_id", "product_name", "department", "line_count"
    )
    with tasks_sized_for(facts):
        return generate_candidates(
            *materialize_concurrently(
                marts.aggregate_customer_preferences(facts), products
            ),
            rules
        )


def score_reorder(
    spark: SparkSession,
    data_dir: str,
    popularity_divisor: float = SERVING_POPULARITY_DIVISOR,
    out: str | None = None,
) -> DataFrame:
    """Predict the reorder probability for each purchased customer-product pair."""
    facts = Tables(spark, data_dir).facts()
    warehouse = _prepare_warehouse_with_model(spark, data_dir, out)
    pairs = with_base_features(
        facts.select("user_id", "product_id").distinct(),
        *warehouse.model_marts(),
        probe=facts
    )
    scored_pairs = replace(
        warehouse.reorder_model(), popularity_divisor=popularity_divisor
    ).score(pairs)
    return scored_pairs.select(
        "user_id", "product_id", "popularity_ratio", "probability"
    )


def recommend_top_n(
    spark: SparkSession, data_dir: str, length: int = USUAL_LIST, out: str | None = None
) -> DataFrame:
    """Return the top N recommended products for each customer, with N between 5 and 20."""
    return _prepare_warehouse_with_model(spark, data_dir, out).recommend(length)


def recommendation_quality(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Grade each customer's recommendation list by its mean score."""
    return grade_lists(recommend_top_n(spark, data_dir, out=out))


def serve_recommendation_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process the stream of recommendation requests and return the response to each."""
    warehouse = _prepare_warehouse_with_model(spark, data_dir, out)
    server = RecommendationServer(
        warehouse.folder / "requests", warehouse.reorder_model(), warehouse.marts
    )
    server.start(
        Tables(spark, data_dir).stream("recommendation_requests")
    ).awaitTermination()
    return server.read()
