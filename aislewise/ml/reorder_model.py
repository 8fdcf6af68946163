"""The reorder classifier: a random forest that predicts which products a customer is likely to buy."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from aislewise.errors import InvalidDataError, MissingDataError
from aislewise.functions.times import utc_now
from aislewise.ml import metrics
from aislewise.ml.block_scoring import Leaves
from aislewise.ml.examples import (
    EXAMPLE_KEY,
    DEFAULT_EXAMPLE_SETTINGS,
    ExampleSettings,
    compute_class_balance,
    build_training_set,
)
from aislewise.ml.features import (
    FEATURES,
    Scaling,
    impute_medians,
    with_derived_features,
)
from aislewise.ml.row_scoring import Trees
from aislewise.ml.sampling import (
    SEED,
    TEST,
    TRAIN,
    repartition_deterministically,
    sample,
    stratified_split,
)
from aislewise.operators.ranking import get_top_n
from aislewise.session import materialize
from aislewise.sources.folders import Folder
from aislewise.sources.versions import VersionStore

log = logging.getLogger(__name__)

# At serving time, popularity is normalized by this fixed line count so that a score never depends on
# which other products are scored. ``ReorderModel.as_trained`` uses the training divisor instead.
SERVING_POPULARITY_DIVISOR = 50_000

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSettings:
    """Random forest hyperparameters and settings for the training and test data."""

    trees: int = 50
    depth: int = 10
    rows_per_leaf: int = 10
    test_share: float = 0.2
    seed: int = SEED
    examples: ExampleSettings = DEFAULT_EXAMPLE_SETTINGS
    # Train on a random sample of this many customers instead of all of them.
    customers: int | None = None


DEFAULT_TRAINING_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class ReorderModel:
    """A fitted random forest with its feature scaling and training metadata."""

    forest: RandomForestClassificationModel
    scaling: Scaling
    metadata: dict
    popularity_divisor: float = SERVING_POPULARITY_DIVISOR
    saved_forest: Folder | None = None

    @cached_property
    def leaves(self) -> Leaves:
        """The forest's leaves for block scoring. They are read from the saved files, so load the model first."""
        if self.saved_forest is None:
            raise MissingDataError(
                "recommendations need a model that was saved and loaded"
            )
        return Leaves.from_nodes(self._saved_nodes(), FEATURES)

    def _saved_nodes(self) -> DataFrame:
        return self.saved_forest.spark.read.parquet((self.saved_forest / "data").path)

    def as_trained(self) -> ReorderModel:
        """Return a copy that uses the training popularity divisor, the maximum ``product_lines`` of the examples."""
        return replace(self, popularity_divisor=self.metadata["popularity_divisor"])

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the derived features and ``probability`` to rows that have the base features. Nothing is refitted."""
        features_df = with_derived_features(pairs, self.popularity_divisor)
        if self.saved_forest is not None:
            # Only a saved forest exposes the nodes needed for vectorized scoring. MLlib scores row by row.
            trees = Trees.from_nodes(self._saved_nodes(), self.forest.getMaxDepth())
            probability_udf = arrow_udf(
                lambda *inputs: trees.probabilities(*inputs), "double"
            )
            return features_df.withColumn(
                "probability", probability_udf(*self.scaling.model_inputs(FEATURES))
            )
        scored = self.forest.transform(
            features_df.withColumn("features", _feature_vector(self.scaling))
        )
        return scored.select(
            *features_df.columns, vector_to_array("probability")[1].alias("probability")
        )

    def top_features(self, spark: SparkSession, limit: int = 5) -> DataFrame:
        """Return the top ``limit`` features by impurity-based importance."""
        importances = zip(FEATURES, self.forest.featureImportances.toArray().tolist())
        importances_df = spark.createDataFrame(
            list(importances), "feature_name string, importance double"
        )
        return get_top_n(
            importances_df,
            [desc("importance"), "feature_name"],
            limit,
            "importance_rank",
        )

    def save(self, folder: Folder) -> None:
        """Replace the model in ``folder``, committing the forest, scaling and metadata atomically."""
        with VersionStore(folder).next_version() as staging_folder:
            self.forest.save((staging_folder / "forest").path)
            self.scaling.save(staging_folder)
            staging_folder.write_json("metadata.json", self.metadata)

    @classmethod
    def load(cls, folder: Folder) -> ReorderModel:
        version_folder = VersionStore(folder).current()
        scaling = Scaling.load(version_folder)
        metadata = version_folder.read_json("metadata.json")
        if metadata["feature_names"] != list(FEATURES):
            raise InvalidDataError(
                f"the model in {version_folder.path} was trained on other features"
            )
        forest_folder = (version_folder / "forest").require("forest")
        return cls(
            RandomForestClassificationModel.load(forest_folder.path),
            scaling,
            metadata,
            saved_forest=forest_folder,
        )


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its report, and the scored examples with features, ``split_name`` and ``probability``."""

    model: ReorderModel
    examples: DataFrame
    report: DataFrame

    def held_out(self) -> DataFrame:
        return self.examples.filter(col("split_name") == TEST)


def materialize_training_set(
    profiles: DataFrame,
    products: DataFrame,
    settings: ExampleSettings = DEFAULT_EXAMPLE_SETTINGS,
) -> DataFrame:
    """Materialize the training set and log its class balance. Raises if either mart is empty."""
    if profiles.isEmpty() or products.isEmpty():
        raise MissingDataError("training needs customers and products in the marts")
    examples = materialize(build_training_set(profiles, products, settings))
    log.info("training examples: %s", compute_class_balance(examples).first().asDict())
    return examples


def train(
    profiles: DataFrame,
    products: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> TrainingResult:
    """Build examples from the marts, fit the forest on the training split and evaluate it on the test split."""
    if settings.customers is not None:
        profiles = sample(profiles, "user_id", settings.customers, settings.seed)
    examples = impute_medians(
        materialize_training_set(profiles, products, settings.examples)
    ).drop("product_name")
    divisor = examples.agg(F.max("product_lines")).first()[0]
    if divisor is None:
        raise MissingDataError("the marts give no training examples")
    split_df = materialize(
        stratified_split(examples, EXAMPLE_KEY, settings.test_share, settings.seed)
    )

    train_df = with_derived_features(
        split_df.filter(col("split_name") == TRAIN), divisor
    )
    scaling = Scaling.fit(train_df)
    start_time = time.perf_counter()
    model = ReorderModel(
        _fit_forest(train_df, scaling, settings),
        scaling,
        {"popularity_divisor": divisor},
    )
    fit_seconds = time.perf_counter() - start_time

    scored = materialize(model.as_trained().score(split_df))
    report = materialize(_build_training_report(scored))
    metadata = {
        "training_date": utc_now().isoformat(),
        "model_type": "RandomForestClassifier",
        "feature_names": list(FEATURES),
        "feature_count": len(FEATURES),
        **model.metadata,
        "fit_seconds": fit_seconds,
        "metrics": report.first().asDict(),
    }
    log.info("reorder model fitted in %.1f s: %s", fit_seconds, metadata["metrics"])
    return TrainingResult(replace(model, metadata=metadata), scored, report)


def _feature_vector(scaling: Scaling) -> Column:
    return array_to_vector(array(*scaling.model_inputs(FEATURES)))


def _fit_forest(
    rows: DataFrame, scaling: Scaling, settings: TrainingSettings
) -> RandomForestClassificationModel:
    positives, negatives, _ = compute_class_balance(rows).first()
    total = positives + negatives
    # Use balanced class weights. Multiples of 2^-10 sum exactly in any order, which keeps training reproducible.
    weight = (
        F.round(total * 512 / when(col("label") == 1, positives).otherwise(negatives))
        / 1024
    )
    inputs = repartition_deterministically(rows, EXAMPLE_KEY, total).select(
        _feature_vector(scaling).alias("features"),
        col("label").alias("label", metadata=_BINARY_LABEL_METADATA),
        weight.alias("weight"),
    )
    forest = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.rows_per_leaf,
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        seed=settings.seed,
        # Cache each row's node id per tree to avoid traversing from the root at every level.
        cacheNodeIds=True,
        checkpointInterval=-1,
    ).fit(inputs)
    # Drop the unused training summary: it references the session, which is not serializable after any observe() call.
    forest._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    return forest


def _build_training_report(scored: DataFrame) -> DataFrame:
    """Return one row with the feature and example counts, followed by the model's metrics."""
    sizes = struct(
        lit(len(FEATURES)).alias("feature_count"),
        count_if(col("label") == 1).alias("positive_count"),
        count_if(col("split_name") == TRAIN).alias("train_count"),
        count_if(col("split_name") == TEST).alias("test_count"),
    )
    metrics_df = metrics.evaluate(scored)
    confusion_columns = metrics.CONFUSION_CELLS.values()
    report = metrics_df.withColumn("sizes", scored.agg(sizes).scalar())
    return report.select(
        "sizes.*", *confusion_columns, *metrics_df.drop(*confusion_columns).columns
    )
