"""Jobs that train the reorder model from the marts, as individual steps or end to end."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from aislewise.functions.times import instant
from aislewise.ml import examples, features, metrics, reorder_model, sampling
from aislewise.ml.examples import EXAMPLE_KEY, DEFAULT_EXAMPLE_SETTINGS, ExampleSettings
from aislewise.ml.reorder_model import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from aislewise.operators import marts, quality
from aislewise.operators.enrich import attach_user_id
from aislewise.plans.marts import customer_profiles, product_stats
from aislewise.session import (
    materialize,
    materialize_concurrently,
    resolve_output_folder,
    tasks_sized_for,
)
from aislewise.sources.mart_store import MODEL_MARTS
from aislewise.sources.tables import Tables
from aislewise.sources.versions import VersionStore
from aislewise.warehouse import Warehouse

# In the time-based split, customer-product pairs first purchased before this date form the training set.
TEST_START_DATE = date(2025, 4, 1)


def sample_customers(
    spark: SparkSession, data_dir: str, size: int = 3000, seed: int = sampling.SEED
) -> DataFrame:
    """Return a reproducible random sample of customers with their order and line counts."""
    return sampling.sample(
        quality.compute_customer_activity(Tables(spark, data_dir).facts()),
        "user_id",
        size,
        seed,
    )


def resolve_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical product for each product name."""
    return examples.deduplicate_products_by_name(product_stats(spark, data_dir)).drop(
        "avg_cart_position"
    )


def popular_pool(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_EXAMPLE_SETTINGS.pool_size
) -> DataFrame:
    """Return the best-selling product names used for hard negative sampling."""
    return examples.build_popular_pool(product_stats(spark, data_dir), size)


def positive_examples(
    spark: SparkSession,
    data_dir: str,
    rules: ExampleSettings = DEFAULT_EXAMPLE_SETTINGS,
) -> DataFrame:
    """Return each customer's favourites ranked 2 to 4, with label 1 and the base features."""
    products = materialize(
        product_stats(spark, data_dir).drop("customer_count", "order_count")
    )
    return examples.positive_examples(
        customer_profiles(spark, data_dir), products, rules
    )


def popular_negatives(
    spark: SparkSession,
    data_dir: str,
    rules: ExampleSettings = DEFAULT_EXAMPLE_SETTINGS,
) -> DataFrame:
    """Sample two best sellers per customer as negatives (label 0), excluding their favourites."""
    negatives = examples.popular_negatives(
        customer_profiles(spark, data_dir), product_stats(spark, data_dir), rules
    )
    return negatives.drop(*features.BASE_FEATURES)


def random_negatives(
    spark: SparkSession,
    data_dir: str,
    rules: ExampleSettings = DEFAULT_EXAMPLE_SETTINGS,
) -> DataFrame:
    """Pair the same two random products with every customer as negatives (label 0), excluding their favourites."""
    negatives = examples.random_negatives(
        customer_profiles(spark, data_dir), product_stats(spark, data_dir), rules
    )
    return negatives.drop(*features.BASE_FEATURES)


def prepare_warehouse_with_model_marts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> Warehouse:
    """Open the warehouse at ``out`` without refreshing its marts.

    If ``out`` is omitted, create a temporary warehouse and build its marts from ``order_facts``.
    """
    warehouse = Warehouse(resolve_output_folder(spark, out))
    if not out:
        facts = Tables(spark, data_dir).facts()
        with tasks_sized_for(facts):
            warehouse.marts.refresh(facts, names=MODEL_MARTS)
    return warehouse


def training_set(
    spark: SparkSession,
    data_dir: str,
    rules: ExampleSettings = DEFAULT_EXAMPLE_SETTINGS,
) -> DataFrame:
    """Build the labelled training set for all customers."""
    return reorder_model.materialize_training_set(
        *prepare_warehouse_with_model_marts(spark, data_dir).model_marts(), rules
    )


def _materialize_feature_marts(facts: DataFrame) -> list[DataFrame]:
    """Materialize only the numeric features of the customer and product marts, so Spark knows their size."""
    return materialize_concurrently(
        marts.aggregate_customer_metrics(facts).select(
            "user_id", *features.CUSTOMER_FEATURES
        ),
        marts.product_stats(facts).select(
            "product_id", "line_count", "avg_cart_position"
        ),
    )


def _with_features(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    profiles, products = _materialize_feature_marts(facts)
    features_df = features.with_base_features(pairs, profiles, products, probe=facts)
    return features.with_derived_features(
        features_df, products.agg(F.max("line_count")).scalar()
    )


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base features for pairs in the order line backlog, imputing medians for values missing from the marts."""
    tables = Tables(spark, data_dir)
    pairs = (
        attach_user_id(tables.lines(), tables.headers())
        .select("user_id", "product_id")
        .dropna()
        .distinct()
    )
    return features.impute_medians(
        materialize(
            features.with_base_features(
                pairs, *_materialize_feature_marts(tables.facts())
            )
        )
    )


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine features for each purchased customer-product pair."""
    facts = Tables(spark, data_dir).facts()
    return _with_features(facts.select("user_id", "product_id").distinct(), facts)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = 0.2,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Label each purchased pair by whether it was ever reordered, then split into train/test stratified by label."""
    pairs = Tables(spark, data_dir).facts().groupBy("user_id", "product_id")
    labelled_pairs = materialize(
        pairs.agg(F.max(col("reordered") == 1).cast("int").alias("label"))
    )
    return sampling.stratified_split(
        labelled_pairs, ["user_id", "product_id"], test_fraction, seed
    )


def standardize_features(
    spark: SparkSession,
    data_dir: str,
    first_test_day: date = TEST_START_DATE,
    out: str | None = None,
) -> DataFrame:
    """Convert each purchased pair's features to z-scores. Fit the scaler on the earlier (train) pairs and save it."""
    facts = Tables(spark, data_dir).facts()
    split_name = when(
        F.min("event_time") < instant(first_test_day), sampling.TRAIN
    ).otherwise(sampling.TEST)
    pairs = materialize(
        facts.groupBy("user_id", "product_id").agg(split_name.alias("split_name"))
    )
    features_df = _with_features(pairs, facts)
    scaler = features.Scaling.fit(
        features_df.filter(col("split_name") == sampling.TRAIN)
    )
    with VersionStore(
        resolve_output_folder(spark, out) / "feature_scaling"
    ).next_version() as staging_dir:
        scaler.save(staging_dir)
    return scaler.apply(features_df)


def train_reorder_model(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Train on the marts in ``out``, save the model there, and return one row of evaluation metrics."""
    return (
        prepare_warehouse_with_model_marts(spark, data_dir, out)
        .train_reorder_model(settings)
        .report
    )


def _train(
    spark: SparkSession, data_dir: str, settings: TrainingSettings
) -> reorder_model.TrainingResult:
    return reorder_model.train(
        *prepare_warehouse_with_model_marts(spark, data_dir).model_marts(), settings
    )


def reorder_holdout_scores(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Return the predicted probability and confusion matrix cell for each holdout example."""
    holdout_df = _train(spark, data_dir, settings).held_out()
    return metrics.with_predictions(
        holdout_df.select(*EXAMPLE_KEY, "label", "probability")
    )


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Compute the model's 2x2 confusion matrix on the holdout set."""
    return metrics.confusion_matrix(_train(spark, data_dir, settings).held_out())


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Return the model's top five features by importance."""
    return _train(spark, data_dir, settings).model.top_features(spark)


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    out: str | None = None,
) -> DataFrame:
    """Check model persistence by scoring the positive examples before saving and after reloading the model."""
    warehouse = prepare_warehouse_with_model_marts(spark, data_dir, out)
    positives = warehouse.train_reorder_model(settings).examples.filter(
        col("label") == 1
    )
    loaded_model = warehouse.reorder_model().as_trained()
    return loaded_model.score(
        positives.withColumnRenamed("probability", "probability_before")
    ).select(
        "user_id",
        "product_id",
        "probability_before",
        col("probability").alias("probability_after"),
        *[
            lit(loaded_model.metadata[name]).alias(name)
            for name in ("feature_count", "feature_names")
        ],
    )
