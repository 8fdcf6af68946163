"""Tests for hard negative sampling from a small synthetic pool of popular products."""

from aislewise.ml.examples import popular_negatives
from tests.support import get_query_plan, collect_sorted_rows, table

PROFILES_SCHEMA = "user_id long, order_count long, weighted_basket double, reorder_pct double, top_products array<string>"
PRODUCTS_SCHEMA = (
    "product_id long, product_name string, line_count long, avg_cart_position double"
)


def test_pool_names_are_not_copied_to_customer_rows(spark):
    profiles_df = table(
        spark, [(1, 1, 1.0, 0.0, ["b"]), (2, 1, 1.0, 0.0, ["c", "a"])], PROFILES_SCHEMA
    )
    products_df = table(
        spark,
        [(product_id, name, 5, 1.0) for product_id, name in enumerate("abc")],
        PRODUCTS_SCHEMA,
    )
    negatives_df = popular_negatives(profiles_df, products_df)
    assert "names#" not in get_query_plan(negatives_df)
    assert collect_sorted_rows(negatives_df, "user_id", "product_name") == [
        (1, "a"),
        (1, "c"),
        (2, "b"),
    ]
    assert popular_negatives(profiles_df, products_df.limit(0)).isEmpty()
