"""Product recommendations, generated by ranking each customer's candidates with the reorder model."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from aislewise.errors import InvalidDataError
from aislewise.ml.block_scoring import RANKED_SCHEMA, rank_blocks
from aislewise.ml.candidates import (
    DEFAULT_POOL_SETTINGS,
    PoolSettings,
    build_candidate_blocks,
)
from aislewise.ml.features import (
    CUSTOMER_FEATURES,
    PRODUCT_FEATURES,
    derive_customer_features,
    derive_product_features,
)
from aislewise.ml.reorder_model import ReorderModel
from aislewise.operators.joins import lookup_join
from aislewise.operators.ranking import collect_sorted_list
from aislewise.operators.requests import (
    LONGEST_LIST,
    SHORTEST_LIST,
    USUAL_LIST,
    parse_requests,
)
from aislewise.session import materialize

# Mean score thresholds above which a list is graded good or medium, respectively.
GOOD_SCORE, MEDIUM_SCORE = 0.5, 0.3


def recommend_top_k_lists(
    model: ReorderModel,
    profiles: DataFrame,
    products: DataFrame,
    length: int,
    settings: PoolSettings = DEFAULT_POOL_SETTINGS,
) -> DataFrame:
    """Score all candidates and return the top ``length`` per customer as lists, breaking ties by lower product id."""
    customer_features = derive_customer_features()
    product_features = derive_product_features(model.popularity_divisor)
    blocks = build_candidate_blocks(
        profiles.withColumns(customer_features),
        products.withColumn("product_lines", col("line_count")).withColumns(
            product_features
        ),
        settings,
        of_customer=model.scaling.model_inputs(
            [*CUSTOMER_FEATURES, *customer_features]
        ),
        of_product=model.scaling.model_inputs([*PRODUCT_FEATURES, *product_features]),
    )
    return blocks.drop("used_fallback").mapInArrow(
        partial(rank_blocks, leaves=model.leaves, length=length), RANKED_SCHEMA
    )


def recommend_top_k(
    model: ReorderModel,
    profiles: DataFrame,
    products: DataFrame,
    length: int,
    settings: PoolSettings = DEFAULT_POOL_SETTINGS,
) -> DataFrame:
    """Explode :func:`recommend_top_k_lists` into one row per customer and ``rec_rank``."""
    entries = posexplode(arrays_zip("product_ids", "probabilities")).alias(
        "place", "entry"
    )
    exploded = recommend_top_k_lists(
        model, profiles, products, length, settings
    ).select("user_id", entries)
    return exploded.select(
        "user_id",
        col("entry.product_ids").alias("product_id"),
        col("entry.probabilities").alias("probability"),
        (col("place") + 1).alias("rec_rank"),
    )


def recommend(
    model: ReorderModel,
    profiles: DataFrame,
    products: DataFrame,
    length: int = USUAL_LIST,
    settings: PoolSettings = DEFAULT_POOL_SETTINGS,
) -> DataFrame:
    """Return the top products for each customer in ``profiles``, enriched with product mart attributes."""
    if not SHORTEST_LIST <= length <= LONGEST_LIST:
        raise InvalidDataError(
            f"a list holds {SHORTEST_LIST} to {LONGEST_LIST} products, not {length}"
        )
    top_k = materialize(recommend_top_k(model, profiles, products, length, settings))
    return lookup_join(top_k, products, "product_id").select(
        *[
            "user_id",
            "rec_rank",
            "product_id",
            "product_name",
            "department",
            "aisle",
            "probability",
        ],
        col("line_count").alias("product_lines"),
        col("reorder_pct").alias("product_reorder_pct"),
    )


def collect_recommendation_lists(recommendations: DataFrame) -> DataFrame:
    """Aggregate to one row per customer, with ``product_ids`` and ``probabilities`` in rank order."""
    return recommendations.groupBy("user_id").agg(
        collect_sorted_list("product_id", "rec_rank").alias("product_ids"),
        collect_sorted_list("probability", "rec_rank").alias("probabilities"),
    )


def grade_lists(recommendations: DataFrame) -> DataFrame:
    """Summarize each customer's scores and grade the list good, medium or poor."""
    score_stats = recommendations.groupBy("user_id").agg(
        count("*").cast("int").alias("recommendation_count"),
        # Clamp the mean to [min, max]: floating-point error can push it out of range, even for equal values.
        least(
            greatest(avg("probability"), F.min("probability")), F.max("probability")
        ).alias("mean_score"),
        F.max("probability").alias("max_score"),
        F.min("probability").alias("min_score"),
    )
    mean = col("mean_score")
    grade = (
        when(mean > GOOD_SCORE, "good")
        .when(mean > MEDIUM_SCORE, "medium")
        .otherwise("poor")
    )
    return score_stats.withColumn("grade", grade)


def serve_requests(
    requests: DataFrame, model: ReorderModel, profiles: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one response per request, with a ``status`` of empty, invalid, not_found or ok.

    Only requested customers are scored, and they are deduplicated so that each is scored once.
    """
    parsed_requests = parse_requests(requests)
    customers = materialize(
        profiles.join(
            parsed_requests.select("user_id").distinct(), "user_id", "left_semi"
        )
    )
    top_k_lists = materialize(
        recommend_top_k_lists(model, customers, products, LONGEST_LIST)
    )
    customer_results = customers.select("user_id", lit("ok").alias("status")).join(
        top_k_lists, "user_id", "left"
    )
    ids, scores = (
        coalesce(F.slice(name, 1, col("list_length")), array())
        for name in top_k_lists.columns[1:]
    )
    return lookup_join(parsed_requests, customer_results, "user_id", "left").select(
        "request_id",
        coalesce("fault", "status", lit("not_found")).alias("status"),
        "user_id",
        array_size(ids).alias("result_count"),
        ids.alias("product_ids"),
        scores.alias("probabilities"),
    )
