"""Candidate generation from the best sellers in each customer's top departments."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aislewise.operators.joins import lookup_join
from aislewise.operators.ranking import get_top_n_per_group
from aislewise.session import materialize

# Customers with the same main departments share a pool. They are salted into blocks of about this size, and the
# pool is replicated per block. This spreads a popular pool across many tasks without a broadcast.
CUSTOMERS_PER_BLOCK = 256
BLOCKS_PER_TASK = 128


@dataclass(frozen=True)
class PoolSettings:
    """Settings for a candidate pool: the ``size`` best sellers in a customer's top ``main_departments`` departments."""

    main_departments: int = 3
    size: int = 1000
    # Fall back to the overall best sellers if the main departments have fewer products than this.
    minimum: int = 100


DEFAULT_POOL_SETTINGS = PoolSettings()


def _best_seller_order() -> list[Column | str]:
    return [desc("line_count"), "product_id"]


def get_top_products_by_department(
    products: DataFrame, settings: PoolSettings = DEFAULT_POOL_SETTINGS
) -> DataFrame:
    """Return the best sellers in each department. Only these products can appear in a candidate pool."""
    return get_top_n_per_group(
        products, ["department"], _best_seller_order(), settings.size, "place"
    ).drop("place")


def _build_pools(
    choices: DataFrame,
    products: DataFrame,
    settings: PoolSettings,
    extra_cols: Sequence[Column],
) -> DataFrame:
    """Add ``pool`` and ``used_fallback`` to each distinct combination of ``main_departments``."""

    def take_top_products(entries: Column) -> Column:
        return F.slice(sort_array(entries), 1, settings.size)

    sort_key = (-col("line_count")).alias("minus_lines")
    entries = collect_list(struct(sort_key, "product_id", "product_name", *extra_cols))
    department_pools = (
        get_top_products_by_department(products, settings)
        .groupBy("department")
        .agg(take_top_products(entries).alias("shelf"))
    )
    fallback_pool = (
        products.orderBy(*_best_seller_order())
        .limit(settings.size)
        .agg(take_top_products(entries))
    )

    departments = choices.withColumn("department", explode_outer("main_departments"))
    grouped = lookup_join(departments, department_pools, "department", "left").groupBy(
        *choices.columns
    )
    pools = grouped.agg(take_top_products(flatten(collect_list("shelf"))).alias("pool"))
    needs_fallback = array_size("pool") < settings.minimum
    return pools.withColumns(
        {
            "used_fallback": needs_fallback,
            "pool": when(needs_fallback, fallback_pool.scalar()).otherwise(col("pool")),
        }
    )


def build_candidate_blocks(
    profiles: DataFrame,
    products: DataFrame,
    settings: PoolSettings = DEFAULT_POOL_SETTINGS,
    of_customer: Sequence[Column] = (),
    of_product: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per block with ``customers``, their shared ``pool`` (best seller first) and ``used_fallback``.

    ``of_customer`` and ``of_product`` are extra columns to include in the customer and product structs.
    """
    customers = profiles.select(
        sort_array(F.slice("departments", 1, settings.main_departments)).alias(
            "main_departments"
        ),
        struct("user_id", "top_products", *of_customer).alias("customer"),
    )
    blocks_per_pool = ceil(count("*") / CUSTOMERS_PER_BLOCK).alias("blocks")
    department_sets = materialize(
        customers.groupBy("main_departments").agg(blocks_per_pool)
    )

    # These rows are small but expensive to process, so derive the partition count from blocks rather than bytes.
    block_count = department_sets.agg(F.sum("blocks")).first()[0] or 0
    partition_count = max(
        profiles.sparkSession.sparkContext.defaultParallelism,
        math.ceil(block_count / BLOCKS_PER_TASK),
    )
    block_keys = ["main_departments", "block"]
    customer_blocks = (
        lookup_join(customers, department_sets, "main_departments")
        .withColumn("block", pmod(xxhash64("customer.user_id"), col("blocks")))
        .repartition(partition_count, *block_keys)
        .groupBy(*block_keys)
        .agg(collect_list("customer").alias("customers"))
    )
    replicated_pools = (
        _build_pools(
            department_sets.repartition(partition_count, "main_departments"),
            products,
            settings,
            of_product,
        )
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .repartition(partition_count, *block_keys)
    )
    return replicated_pools.join(
        customer_blocks.hint("shuffle_hash"), block_keys
    ).select("customers", "pool", "used_fallback")


def generate_candidates(
    profiles: DataFrame,
    products: DataFrame,
    settings: PoolSettings = DEFAULT_POOL_SETTINGS,
) -> DataFrame:
    """Return one row per customer and pool product, excluding the customer's favourites.

    ``pool_rank`` is assigned before favourites are removed, and the resulting gaps are not filled.
    """
    customers = build_candidate_blocks(profiles, products, settings).select(
        inline("customers"), "pool", "used_fallback"
    )
    pairs = customers.select("*", posexplode("pool").alias("place", "product"))
    return pairs.filter(
        ~array_contains("top_products", col("product.product_name"))
    ).select(
        "user_id",
        "product.product_id",
        (col("place") + 1).alias("pool_rank"),
        "used_fallback",
    )
