"""Labelled training examples for the reorder model, built from the customer and product marts."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    greatest,
    inline_outer,
    lit,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
)

from aislewise.ml.features import BASE_FEATURES, select_product_features
from aislewise.ml.sampling import SEED, sample, sampling_hash
from aislewise.operators.joins import lookup_join
from aislewise.session import materialize


@dataclass(frozen=True)
class ExampleSettings:
    """Settings for positive example selection and negative sampling."""

    # The top-ranked favourite is excluded because it is too easy to predict.
    first_positive_rank: int = 2
    last_positive_rank: int = 4
    pool_size: int = 200
    popular_draws: int = 2
    random_draws: int = 2
    seed: int = SEED


DEFAULT_EXAMPLE_SETTINGS = ExampleSettings()

EXAMPLE_KEY = ("user_id", "example_kind", "product_id")
_EXAMPLE_COLUMNS = ("product_id", "product_name", *BASE_FEATURES)


def deduplicate_products_by_name(products: DataFrame) -> DataFrame:
    """Keep the best seller per name, breaking ties by lowest id, since profiles reference products only by name."""
    product = struct("product_id", "line_count", "avg_cart_position")
    best_seller = min_by(product, struct(-col("line_count"), "product_id"))
    deduplicated = products.groupBy("product_name").agg(
        best_seller.alias("best"), count("*").alias("id_count")
    )
    return deduplicated.select("product_name", "best.*", "id_count")


def build_popular_pool(
    products: DataFrame, size: int = DEFAULT_EXAMPLE_SETTINGS.pool_size
) -> DataFrame:
    """Deduplicate the ``size`` best sellers by name. The limit never drops the best seller of an included name."""
    return deduplicate_products_by_name(
        products.orderBy(desc("line_count"), "product_id").limit(size)
    ).drop("id_count")


def positive_examples(
    profiles: DataFrame,
    products: DataFrame,
    rules: ExampleSettings = DEFAULT_EXAMPLE_SETTINGS,
) -> DataFrame:
    """Build positives (label 1) from favourites in the configured rank range, skipping unmatched product names."""
    favourites = profiles.select(
        "*", posexplode("top_products").alias("place", "product_name")
    )
    favourites = favourites.withColumn("favourite_rank", col("place") + 1).filter(
        col("favourite_rank").between(
            rules.first_positive_rank, rules.last_positive_rank
        )
    )
    matched = lookup_join(
        favourites,
        select_product_features(deduplicate_products_by_name(products), "product_name"),
        "product_name",
    )
    return matched.select(
        "user_id", "favourite_rank", *_EXAMPLE_COLUMNS, lit(1).alias("label")
    )


def _index_skipping_excluded(excluded_col: str, index: Column) -> Column:
    """Map ``index`` among the remaining items to its index in the full list, skipping those in ``excluded_col``."""
    return aggregate(
        sort_array(excluded_col),
        index,
        lambda acc, excluded_idx: acc + (excluded_idx <= acc).cast("long"),
    )


def popular_negatives(
    profiles: DataFrame,
    products: DataFrame,
    rules: ExampleSettings = DEFAULT_EXAMPLE_SETTINGS,
) -> DataFrame:
    """Sample negatives (label 0) from the best sellers, per customer and without replacement, excluding favourites.

    Each draw is an index into the remaining names, which avoids cross joining customers with the pool.
    """
    pool = materialize(
        select_product_features(
            build_popular_pool(products, rules.pool_size), "product_name"
        )
    )
    # Collect the names (at most ``pool_size``) into a literal; a column would be copied into every row at each step.
    pool_names = pool.agg(sort_array(collect_list("product_name"))).first()[0]
    names_array = lit(pool_names).cast("array<string>")
    favourite_indices = transform(
        "top_products", lambda name: array_position(names_array, name) - 1
    )
    customers = profiles.withColumn(
        "taken", array_distinct(F.filter(favourite_indices, lambda index: index >= 0))
    )
    draw_cols = [f"draw_{i}" for i in range(rules.popular_draws)]
    for draw_col in draw_cols:
        remaining_count = len(pool_names) - array_size("taken")
        index = pmod(
            sampling_hash(rules.seed, draw_col, "user_id"),
            greatest(remaining_count, lit(1)),
        )
        customers = customers.withColumn(
            draw_col, _index_skipping_excluded("taken", index)
        )
        customers = customers.withColumn("taken", array_append("taken", col(draw_col)))
    sampled_names = array(
        *[get(names_array, col(draw_col).cast("int")) for draw_col in draw_cols]
    )
    sampled_pairs = customers.select(
        *profiles.columns, posexplode(sampled_names).alias("place", "product_name")
    )
    return lookup_join(sampled_pairs, pool, "product_name").select(
        "user_id",
        (col("place") + 1).alias("draw_no"),
        *_EXAMPLE_COLUMNS,
        lit(0).alias("label"),
    )


def random_negatives(
    profiles: DataFrame,
    products: DataFrame,
    rules: ExampleSettings = DEFAULT_EXAMPLE_SETTINGS,
) -> DataFrame:
    """Sample random negatives (label 0) shared by all customers. Favourites are dropped without resampling."""
    sampled_products = sample(
        select_product_features(products, "product_name"),
        "product_id",
        rules.random_draws,
        rules.seed,
    )
    customers = profiles.withColumn(
        "drawn", sampled_products.agg(collect_list(struct("*"))).scalar()
    )
    is_favourite = array_contains("top_products", col("product_name"))
    pairs = customers.select("*", inline_outer("drawn")).filter(~is_favourite)
    return pairs.select("user_id", *_EXAMPLE_COLUMNS, lit(0).alias("label"))


def build_training_set(
    profiles: DataFrame,
    products: DataFrame,
    rules: ExampleSettings = DEFAULT_EXAMPLE_SETTINGS,
) -> DataFrame:
    """Union all three example kinds with their base features. A pair drawn by both negative samplers appears twice."""
    builders = {
        "positive": positive_examples,
        "popular": popular_negatives,
        "random": random_negatives,
    }
    example_dfs = [
        builder(profiles, products, rules).select(
            "user_id", lit(kind).alias("example_kind"), *_EXAMPLE_COLUMNS, "label"
        )
        for kind, builder in builders.items()
    ]
    return reduce(DataFrame.unionByName, example_dfs)


def compute_class_balance(examples: DataFrame) -> DataFrame:
    """Return a single row with both class counts and the positive-to-negative ratio."""
    positives = count_if(col("label") == 1)
    negatives = count_if(col("label") == 0)
    return examples.agg(
        positives.alias("positive_count"),
        negatives.alias("negative_count"),
        (positives / greatest(negatives, lit(1))).alias("positives_per_negative"),
    )
