"""Parse recommendation requests from raw form input: a user-entered customer ID and a list length."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from aislewise.functions.text import parse_signed_int
from aislewise.operators.joins import lookup_join

SHORTEST_LIST = 5
USUAL_LIST = 10
LONGEST_LIST = 20


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``user_id`` and clamp ``list_length``. Set ``fault`` to ``empty`` or ``invalid`` if the ID cannot be parsed."""
    raw_input = col("user_input")
    user_id = parse_signed_int(raw_input)
    error = when(raw_input.isNull() | (raw_input == ""), "empty").when(
        user_id.isNull(), "invalid"
    )
    requested_length = coalesce("top_n", lit(USUAL_LIST))
    length = least(greatest(requested_length, lit(SHORTEST_LIST)), lit(LONGEST_LIST))
    return requests.select(
        "request_id",
        user_id.alias("user_id"),
        length.alias("list_length"),
        error.alias("fault"),
    )


def look_up_customers(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Look up the profile for each request with a valid ID. Unknown customers get ``found`` false and null profile columns."""
    profile_columns = [
        "order_count",
        "line_count",
        "weighted_basket",
        "reorder_pct",
        "top_products",
    ]
    valid_requests = parse_requests(requests).filter(col("user_id").isNotNull())
    joined = lookup_join(
        valid_requests, profiles.select("user_id", *profile_columns), "user_id", "left"
    )
    return joined.select(
        "request_id",
        "user_id",
        col("line_count").isNotNull().alias("found"),
        *profile_columns
    )
