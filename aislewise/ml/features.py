"""Lookup, imputation, derivation and scaling of the reorder model's nine features.

The product's own reorder rate is deliberately excluded to avoid label leakage.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    log1p,
    stddev_pop,
    try_divide,
    when,
)

from aislewise.operators.joins import lookup_join
from aislewise.operators.ranking import with_running_total
from aislewise.sources.folders import Folder

log = logging.getLogger(__name__)

CUSTOMER_FEATURES = ("order_count", "weighted_basket", "reorder_pct")
PRODUCT_FEATURES = ("product_lines", "avg_cart_position")
BASE_FEATURES = CUSTOMER_FEATURES + PRODUCT_FEATURES
FEATURES = (
    *BASE_FEATURES,
    "popularity_ratio",
    "client_loyalty",
    "product_popularity_score",
    "client_engagement",
)


def select_product_features(products: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the product mart's feature columns, aliased to their feature names, plus ``extra_columns``."""
    return products.select(
        "product_id",
        *extra_columns,
        col("line_count").alias("product_lines"),
        "avg_cart_position",
    )


def with_base_features(
    pairs: DataFrame,
    profiles: DataFrame,
    products: DataFrame,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left-join the base features to (user_id, product_id) pairs; null for unmatched customers or products."""
    probe = pairs if probe is None else probe
    with_customer = lookup_join(
        pairs, profiles.select("user_id", *CUSTOMER_FEATURES), "user_id", "left", probe
    )
    with_product = lookup_join(
        with_customer, select_product_features(products), "product_id", "left", probe
    )
    return with_product.select(*pairs.columns, *BASE_FEATURES)


def derive_customer_features() -> dict[str, Column]:
    """Return expressions for the features derived from the customer's base features only."""
    return {
        "client_loyalty": col("reorder_pct") * col("order_count"),
        "client_engagement": col("order_count") * col("weighted_basket"),
    }


def derive_product_features(popularity_divisor: float | Column) -> dict[str, Column]:
    """Return expressions for the features derived from the product's base features only."""
    return {
        "popularity_ratio": col("product_lines") / popularity_divisor,
        "product_popularity_score": try_divide(
            log1p("product_lines"), col("avg_cart_position") + 1
        ),
    }


def with_derived_features(
    df: DataFrame, popularity_divisor: float | Column
) -> DataFrame:
    """Add the four derived features. ``popularity_ratio`` is ``product_lines / popularity_divisor``."""
    derived = derive_customer_features() | derive_product_features(popularity_divisor)
    return df.withColumns({name: derived[name] for name in FEATURES if name in derived})


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute each column's exact median, skipping all-null columns. Even counts average the two middle values.

    Spark's built-in ``median`` collects all distinct values in one task, so this counts and ranks them in parallel.
    """
    values = df.select(*[col(name).cast("double") for name in columns]).unpivot(
        [], list(columns), "name", "value"
    )
    counts = values.filter(col("value").isNotNull()).groupBy("name", "value").count()
    ranked = with_running_total(counts, ["value"], col("count"), "up_to", by=["name"])
    midpoints = ranked.groupBy("name").agg((F.sum("count") / 2).alias("half"))
    middle_values = ranked.join(midpoints, "name").filter(
        col("half").between(col("up_to") - col("count"), col("up_to"))
    )
    return dict(middle_values.groupBy("name").agg(avg("value")).collect())


def count_missing(
    df: DataFrame, columns: Sequence[str] = BASE_FEATURES
) -> dict[str, int]:
    """Count the nulls in each column."""
    return (
        df.agg(*[count_if(col(name).isNull()).alias(name) for name in columns])
        .first()
        .asDict()
    )


def impute_medians(df: DataFrame, columns: Sequence[str] = BASE_FEATURES) -> DataFrame:
    """Cast each column to double, impute nulls with its median, and add a per-row ``missing_count``."""
    null_counts = count_missing(df, columns)
    log.info("missing values per feature: %s", null_counts)
    columns_with_nulls = [name for name in columns if null_counts[name]]
    medians = compute_medians(df, columns_with_nulls) if columns_with_nulls else {}
    imputed = {
        name: coalesce(col(name).cast("double"), lit(medians.get(name)))
        for name in columns
    }
    return df.withColumns(
        {
            **imputed,
            "missing_count": sum(col(name).isNull().cast("int") for name in columns),
        }
    )


@dataclass(frozen=True)
class Scaling:
    """Means and population standard deviations for z-score scaling. Both are None for an all-null feature."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str] = FEATURES) -> Scaling:
        """Fit the scaler. Constant features, detected by min == max to avoid floating-point noise, get stddev 1."""

        def mean_and_stddev(name: str) -> Column:
            value = col(name).cast("double")
            constant_stats = array(F.min(value), lit(1.0))
            return when(F.min(value) == F.max(value), constant_stats).otherwise(
                array(avg(value), stddev_pop(value))
            )

        means, stddevs = zip(*train_df.agg(*map(mean_and_stddev, columns)).first())
        return cls(dict(zip(columns, means)), dict(zip(columns, stddevs)))

    def save(self, folder: Folder) -> None:
        folder.write_json("scaling.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Scaling:
        return cls(**folder.read_json("scaling.json"))

    def z_score(self, name: str) -> Column:
        return (col(name).cast("double") - lit(self.means[name])) / lit(
            self.deviations[name]
        )

    def model_inputs(self, columns: Sequence[str]) -> list[Column]:
        """Return the standardized feature columns, replacing null z-scores with 0 (the mean)."""
        return [coalesce(self.z_score(name), lit(0.0)).alias(name) for name in columns]

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.z_score(name) for name in self.means})
