"""Multi-job workflows on a single warehouse. A run stops at the first failure, and reruns do not duplicate data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, coalesce, col, lit

from aislewise.functions.times import instant, utc_now
from aislewise.ml.recommend import collect_recommendation_lists
from aislewise.operators.sales import count_lines
from aislewise.plans.ingest import ingest_pending_messages
from aislewise.session import resolve_output_folder
from aislewise.sources.tables import Tables
from aislewise.streaming.file_router import FileRouter
from aislewise.streaming.ingest import Ingest
from aislewise.warehouse import Warehouse


def topic_to_marts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load historical facts, ingest pending messages, refresh all marts, and return the department mart."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(resolve_output_folder(spark, out))
    warehouse.load_history(tables.facts())
    ingest_pending_messages(warehouse, tables)
    warehouse.marts.refresh(warehouse.facts.read())
    return warehouse.marts.read("department_performance").drop("updated_at")


def files_to_recommendations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest landed files via the topic, refresh marts, retrain, and return one row of recommendations per customer."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(resolve_output_folder(spark, out))
    warehouse.load_history(tables.facts())
    router = FileRouter(warehouse.folder / "file_router", warehouse.topic)
    router.start(tables.stream("order_file_lines")).awaitTermination()
    ingest = Ingest(
        warehouse.folder / "file_ingest",
        warehouse.facts,
        tables.catalog(),
        tables.headers,
    )
    ingest.start(warehouse.topic).awaitTermination()
    warehouse.marts.refresh(warehouse.facts.read())
    warehouse.train_reorder_model()
    recommendations = collect_recommendation_lists(warehouse.recommend())

    historical_counts = count_lines(tables.facts(), "user_id").withColumnRenamed(
        "line_count", "earlier_lines"
    )
    profiles = warehouse.marts.read("customer_profiles")
    customers = profiles.join(historical_counts, "user_id", "left").join(
        recommendations, "user_id", "left"
    )
    product_ids = coalesce("product_ids", array())
    return customers.select(
        "user_id",
        "order_count",
        "line_count",
        (col("line_count") - coalesce("earlier_lines", lit(0))).alias("new_line_count"),
        array_size(product_ids).alias("result_count"),
        product_ids.alias("product_ids"),
    )


def incremental_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batch: str = "backfill",
    now: datetime | None = None,
) -> DataFrame:
    """Backfill pending order lines, refresh only the affected profiles, and return the customer mart."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(resolve_output_folder(spark, out))
    warehouse.load_history(tables.facts())
    if not warehouse.marts.holds("customer_profiles"):
        warehouse.marts.refresh(warehouse.facts.read(), names=["customer_profiles"])
    new_facts = warehouse.backfill(
        tables.lines(), tables.headers(), tables.catalog(), batch, now
    )
    refreshed_at = utc_now()
    warehouse.marts.refresh_profiles(warehouse.facts.read(), new_facts, refreshed_at)
    profiles = warehouse.marts.read("customer_profiles")
    return profiles.withColumn(
        "refreshed", col("updated_at") == instant(refreshed_at)
    ).drop("updated_at")
