"""Customer, product, department and time-of-week data marts.

The *weighted basket* is the size of each line's full order, averaged over the lines in a group. Baskets of 3 and 1
lines give 2.5, whereas the unweighted average used in the sales metrics gives 2.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    struct,
    when,
    xxhash64,
)

from aislewise.functions.ratios import rounded_percent, rounded_ratio
from aislewise.operators.filters import Selection
from aislewise.operators.joins import find_hot_key_hashes, lookup_join
from aislewise.operators.ranking import (
    collect_sorted_list,
    get_top_n_per_group,
    get_top_n,
)
from aislewise.operators.sales import count_lines, rank_by_line_count
from aislewise.operators.tallies import merge_shares, rank_lines, build_ranking_ddl
from aislewise.schemas import PRODUCT_TEXT_COLUMNS
from aislewise.session import materialize

FAVOURITE_COUNT = 5
# Target number of lines that each task counts and ranks, regardless of the total input size.
LINES_PER_TASK = 500_000

_PROFILE_INPUT_COLUMNS = (
    "user_id",
    "order_id",
    "order_number",
    "event_time",
    "reordered",
    "department",
    "product_name",
)


def compute_order_sizes(facts: DataFrame) -> DataFrame:
    """Count the lines in each order, across customers, dates and departments."""
    return facts.groupBy("order_id").agg(count("*").alias("basket_size"))


def with_basket_size(facts: DataFrame) -> DataFrame:
    """Add the order size to each line. Uses an aggregate and a join, as a window would put a huge order in one task."""
    return lookup_join(facts, compute_order_sizes(facts), "order_id").select(
        *facts.columns, "basket_size"
    )


def _aggregate_by_order(
    facts: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate to one row per order and ``keys``, with the line count in ``lines``."""
    return facts.groupBy("order_id", *keys).agg(count("*").alias("lines"), *measures)


def _with_basket_size(parts: DataFrame) -> DataFrame:
    """Add ``basket_size``. A window is safe here because an order has at most one row per department or hour."""
    return parts.withColumn(
        "basket_size", F.sum("lines").over(Window.partitionBy("order_id"))
    )


def _get_multi_part_order_sizes(parts: DataFrame) -> DataFrame:
    """Return the sizes of orders that span multiple groups, materialized so that a small result can be broadcast."""
    orders = parts.groupBy("order_id").agg(
        F.sum("lines").alias("basket_size"), count("*").alias("parts")
    )
    return materialize(orders.filter(col("parts") > 1).drop("parts"))


def _weighted_basket() -> Column:
    weighted_size = col("lines").cast("decimal(15,0)") * col("basket_size").cast(
        "decimal(15,0)"
    )
    return rounded_ratio(F.sum(weighted_size), F.sum("lines")).alias("weighted_basket")


def _reorder_pct() -> Column:
    return rounded_percent(F.sum("reorders"), F.sum("lines")).alias("reorder_pct")


def aggregate_customer_metrics(
    facts: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Aggregate metrics per customer. Pass ``sizes`` from :func:`compute_order_sizes` if ``facts`` has partial orders.

    Any number of customers may share an order ID, so order sizes come from a join rather than a window. Orders with
    a single customer can be omitted from ``sizes``.
    """
    customer_orders = _aggregate_by_order(
        facts,
        ["user_id"],
        F.sum("reordered").alias("reorders"),
        F.max("order_number").alias("order_number"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    if sizes is None:
        customer_orders = materialize(customer_orders)
        sizes = _get_multi_part_order_sizes(customer_orders)
    with_sizes = lookup_join(
        customer_orders.filter(col("order_id").isNotNull()), sizes, "order_id", "left"
    )
    return (
        with_sizes.withColumn("basket_size", coalesce("basket_size", "lines"))
        .groupBy("user_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            _weighted_basket(),
            F.max("order_number").alias("last_order_number"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            _reorder_pct(),
        )
    )


def rank_customer_departments(facts: DataFrame) -> DataFrame:
    """List every department each customer bought from, by descending line count."""
    by_customer = count_lines(facts, "user_id", "department").groupBy("user_id")
    return by_customer.agg(
        collect_sorted_list("department", -col("line_count")).alias("departments")
    )


def rank_customer_products(facts: DataFrame, limit: int = FAVOURITE_COUNT) -> DataFrame:
    """Return each customer's most purchased product names, with exact counts."""
    counts = count_lines(facts, "user_id", "product_name")
    ranked = get_top_n_per_group(
        counts,
        ["user_id"],
        [desc("line_count"), "product_name"],
        limit,
        "favourite_rank",
    )
    return ranked.select("user_id", "favourite_rank", "product_name", "line_count")


def aggregate_customer_preferences(facts: DataFrame) -> DataFrame:
    """Return each customer's ``departments`` and ``top_products`` as ranked arrays.

    Customer-product pairs rarely repeat within a file, so map-side aggregation would use a lot of memory for little
    gain. Instead, lines are repartitioned by customer once, then counted and ranked within each partition. Hot customer
    keys are salted by product name, and only the top entries of each partial ranking are merged.
    """
    lines = facts.select("user_id", "department", "product_name")
    partition_keys = ["user_id"]
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, lines.count() // LINES_PER_TASK)
    if hot_key_hashes := find_hot_key_hashes(lines, partition_keys):
        salt = when(
            xxhash64("user_id").isin(hot_key_hashes), F.hash("product_name")
        ).otherwise(0)
        lines = lines.withColumn("share", salt)
        partition_keys = ["user_id", "share"]
    limits = {"department": None, "product_name": FAVOURITE_COUNT}
    output_schema = f"user_id {lines.schema['user_id'].dataType.simpleString()}, {build_ranking_ddl(limits)}"
    partitioned = lines.repartition(num_partitions, *partition_keys).drop("share")
    ranked = partitioned.mapInArrow(partial(rank_lines, limits=limits), output_schema)
    if hot_key_hashes:
        # These tasks buffer only a few partial rankings. Reusing ``num_partitions`` would grow the shuffle block count quadratically.
        flagged = ranked.repartition(parallelism, "user_id").withColumn(
            "is_share", xxhash64("user_id").isin(hot_key_hashes)
        )
        ranked = flagged.mapInArrow(partial(merge_shares, limits=limits), output_schema)
    return ranked.select(
        "user_id",
        array_compact("department").alias("departments"),
        array_compact("product_name").alias("top_products"),
    )


def customer_profiles(facts: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Build the customer mart. Use :func:`aggregate_customer_metrics` if the preference arrays are not needed."""
    return aggregate_customer_metrics(facts, sizes).join(
        aggregate_customer_preferences(facts), "user_id", "left"
    )


def build_affected_profiles(facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Rebuild the profiles of customers with an order in ``new_facts``. ``facts`` must already include ``new_facts``.

    A new line increases its order's size, which changes the weighted basket of every customer in that order.
    Affected customers are identified from the line counts per order and customer, and only their lines are fetched.
    """

    def semi_join(df: DataFrame, join_key: str, keys_df: DataFrame) -> DataFrame:
        return lookup_join(
            df, materialize(keys_df.select(join_key).distinct()), join_key, "left_semi"
        )

    customer_orders = materialize(_aggregate_by_order(facts, ["user_id"]))
    affected_lines = semi_join(
        facts.select(*_PROFILE_INPUT_COLUMNS),
        "user_id",
        semi_join(customer_orders, "order_id", new_facts),
    )
    return customer_profiles(
        materialize(affected_lines), _get_multi_part_order_sizes(customer_orders)
    )


def aggregate_product_totals(facts: DataFrame) -> DataFrame:
    """Compute sums and distinct counts per product. If its text columns conflict, keep the tuple that sorts first."""
    # Pre-aggregate per text variant so the fact scan uses a hash aggregation; min() over strings would force a sort.
    variant_totals = facts.groupBy("product_id", *PRODUCT_TEXT_COLUMNS).agg(
        count("*").alias("line_count"),
        F.sum("reordered").alias("reorders"),
        F.sum("add_to_cart_order").alias("positions"),
    )
    totals = variant_totals.groupBy("product_id").agg(
        F.min(struct(*PRODUCT_TEXT_COLUMNS)).alias("texts"),
        *[F.sum(name).alias(name) for name in ("line_count", "reorders", "positions")],
    )
    distinct_counts = facts.groupBy("product_id").agg(
        count_distinct("user_id").alias("customer_count"),
        count_distinct("order_id").alias("order_count"),
    )
    return totals.join(distinct_counts, "product_id", "left")


def derive_product_stats(totals: DataFrame) -> DataFrame:
    """Derive rates from :func:`aggregate_product_totals`. The live product mart maintains the same totals."""
    return totals.select(
        "product_id",
        "texts.*",
        "line_count",
        "customer_count",
        "order_count",
        rounded_percent(col("reorders"), col("line_count")).alias("reorder_pct"),
        rounded_ratio(col("positions"), col("line_count")).alias("avg_cart_position"),
    )


def product_stats(facts: DataFrame) -> DataFrame:
    """Build the product mart."""
    return derive_product_stats(aggregate_product_totals(facts))


def department_performance(facts: DataFrame) -> DataFrame:
    """Build the department mart. The weighted basket uses the full order size, including other departments."""
    department_orders = _with_basket_size(
        _aggregate_by_order(facts, ["department"], F.sum("reordered").alias("reorders"))
    )
    sales = department_orders.groupBy("department").agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("order_count"),
        _reorder_pct(),
        _weighted_basket(),
    )
    distinct_counts = facts.groupBy("department").agg(
        count_distinct("product_id").alias("product_count"),
        count_distinct("user_id").alias("customer_count"),
    )
    return sales.join(distinct_counts, "department", "left").select(
        "department",
        "line_count",
        "product_count",
        "customer_count",
        "order_count",
        "reorder_pct",
        "weighted_basket",
    )


def temporal_patterns(facts: DataFrame) -> DataFrame:
    """Build the time-of-week mart, with one row per weekday and hour in which orders were placed."""
    patterns = (
        _with_basket_size(_aggregate_by_order(facts, ["dow", "hour"]))
        .groupBy("dow", "hour")
        .agg(
            count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            _weighted_basket(),
        )
    )
    return patterns.select(concat_ws("_", "dow", "hour").alias("pattern_id"), "*")


def get_top_customers(profiles: DataFrame, limit: int = 5) -> DataFrame:
    """Return the customers with the most orders, breaking ties by ascending ``user_id``."""
    customers = profiles.select(
        "user_id", "order_count", "line_count", "weighted_basket"
    )
    return get_top_n(
        customers, [desc("order_count"), "user_id"], limit, "activity_rank"
    )


def get_popular_products(
    products: DataFrame, departments: Sequence[str] = (), limit: int | None = None
) -> DataFrame:
    """Return the product mart's best sellers. Empty ``departments`` selects all; a ``limit`` of None or 0 is unlimited."""
    filtered = (
        Selection(departments)
        .apply(products)
        .select("product_id", *PRODUCT_TEXT_COLUMNS, "line_count")
    )
    return rank_by_line_count(filtered, "product_id", limit or None)
