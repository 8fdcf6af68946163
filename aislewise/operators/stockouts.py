"""Stockout period detection based on each product's running stock balance."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lead, lit, max_by, zeroifnull

from aislewise.functions.times import utc_date
from aislewise.operators.stock import (
    aggregate_stock_counts,
    filter_valid_deliveries,
    filter_valid_levels,
)
from aislewise.schemas import INT, LONG, TEXT, TIME, schema
from aislewise.session import materialize

MOVEMENT_SCHEMA = schema(
    product_id=LONG,
    at=TIME,
    sold=LONG,
    received=LONG,
    location_id=LONG,
    level_id=LONG,
    on_hand=INT,
    kind=TEXT,
)


def build_movements(
    facts: DataFrame, levels: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Union sales and receipts (``kind`` flow) with stock counts (``kind`` count). Supports streaming inputs."""
    flow_kind, count_kind = (lit(kind).alias("kind") for kind in ("flow", "count"))
    receipts = filter_valid_deliveries(deliveries).dropna(subset="received_at")
    sources = [
        facts.select(
            "product_id", col("event_time").alias("at"), lit(1).alias("sold"), flow_kind
        ),
        receipts.select(
            "product_id",
            col("received_at").alias("at"),
            col("quantity").alias("received"),
            flow_kind,
        ),
        filter_valid_levels(levels)
        .withColumnRenamed("counted_at", "at")
        .select("*", count_kind),
    ]
    movements = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sources
    )
    return movements.select(
        *[col(field.name).cast(field.dataType) for field in MOVEMENT_SCHEMA]
    )


def extract_stock_counts(movements: DataFrame) -> DataFrame:
    """Return ``counted_units`` per product and timestamp ``at``."""
    count_rows = movements.filter(col("kind") == "count")
    levels = count_rows.select(
        "level_id",
        "product_id",
        "location_id",
        "on_hand",
        col("at").alias("counted_at"),
    )
    return aggregate_stock_counts(levels).withColumnRenamed("counted_at", "at")


def detect_stockouts(movements: DataFrame) -> DataFrame:
    """Return ``product_id``, ``started_at``, ``ended_at`` (null if ongoing) and ``oversold_units`` per stockout.

    The balance starts at the product's first stock count and is evaluated once per timestamp, after all movements at
    that time; a count overrides simultaneous sales and receipts. A stockout starts when the balance drops to zero or
    below, and ends when it becomes positive again.
    """
    balances = _compute_balances(movements)
    is_stockout = col("balance") <= 0
    was_stockout = coalesce(col("balance_before") <= 0, lit(False))
    # Only a receipt or a count can end a stockout, so even high-volume products have few state transitions.
    transitions = balances.filter(is_stockout != was_stockout)
    product_window = Window.partitionBy("product_id").orderBy("at")
    sold_by_end = coalesce(
        lead(col("sold_so_far") - col("sold")).over(product_window), "sold_in_all"
    )
    periods = transitions.withColumns(
        {"ended_at": lead("at").over(product_window), "sold_by_end": sold_by_end}
    ).filter(is_stockout)
    oversold = (col("sold_by_end") - col("sold_so_far")).alias("oversold_units")
    return periods.select(
        "product_id", col("at").alias("started_at"), "ended_at", oversold
    )


def _compute_balances(movements: DataFrame) -> DataFrame:
    """Compute each product's balance before and after every timestamp, along with its cumulative sales.

    The balance is the cumulative net flow plus the correction from the latest stock count. Both are computed within
    each day first and then carried forward across days, which avoids skew by spreading a high-volume product's
    history over many tasks.
    """
    flows = movements.filter(col("kind") == "flow").select(
        "product_id", "at", "sold", "received"
    )
    by_timestamp = flows.unionByName(
        extract_stock_counts(movements), allowMissingColumns=True
    ).groupBy("product_id", "at")
    timestamp_totals = by_timestamp.agg(
        zeroifnull(F.sum("sold")).alias("sold"),
        (zeroifnull(F.sum("received")) - zeroifnull(F.sum("sold"))).alias("change"),
        F.max("counted_units").alias("counted"),
    )
    intraday_window = (
        Window.partitionBy("product_id", "day")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_intraday_window = intraday_window.rowsBetween(Window.unboundedPreceding, -1)
    correction = last(col("counted") - col("net"), ignorenulls=True)
    intraday_totals = materialize(
        timestamp_totals.withColumn("day", utc_date("at"))
        .withColumns(
            {
                "net": F.sum("change").over(intraday_window),
                "sold_today": F.sum("sold").over(intraday_window),
            }
        )
        .withColumns(
            {
                "correction": correction.over(intraday_window),
                "earlier_correction": correction.over(prior_intraday_window),
            }
        )
    )

    daily_totals = intraday_totals.groupBy("product_id", "day").agg(
        F.sum("change").alias("change"),
        F.sum("sold").alias("sold"),
        max_by(col("net") + col("correction"), "at").alias("counted"),
    )
    product_window = Window.partitionBy("product_id")
    prior_days_window = product_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opening_balances = daily_totals.withColumn(
        "net", F.sum("change").over(product_window.orderBy("day"))
    ).select(
        "product_id",
        "day",
        (col("net") - col("change") + correction.over(prior_days_window)).alias(
            "opening"
        ),
        zeroifnull(F.sum("sold").over(prior_days_window)).alias("sold_earlier"),
        F.sum("sold").over(product_window).alias("sold_in_all"),
    )
    return intraday_totals.join(opening_balances, ["product_id", "day"]).withColumns(
        {
            "balance": col("net") + coalesce("correction", "opening"),
            "balance_before": col("net")
            - col("change")
            + coalesce("earlier_correction", "opening"),
            "sold_so_far": col("sold_earlier") + col("sold_today"),
        }
    )
