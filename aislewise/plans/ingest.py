"""Jobs for ingesting order lines, maintaining the fact table and reconciling dropped records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from aislewise.functions.times import utc_date, utc_now
from aislewise.operators import reconcile
from aislewise.operators.decode import LINE_FIELDS, decode_messages
from aislewise.operators.enrich import enrich_lines
from aislewise.operators.headers import get_first_headers, build_header_snapshot
from aislewise.schemas import TEXT
from aislewise.session import materialize, resolve_output_folder
from aislewise.sources.tables import Tables
from aislewise.sources.topics import ParquetTopic
from aislewise.streaming.file_router import FileRouter
from aislewise.streaming.header_wait import LineHeaderJoiner
from aislewise.streaming.ingest import Ingest
from aislewise.warehouse import Warehouse


def decode_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed order line, or report why it was rejected."""
    decoded = decode_messages(Tables(spark, data_dir).read("line_messages"))
    return decoded.select("partition_id", "msg_offset", "status", *LINE_FIELDS)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension: name, aisle and department."""
    return Tables(spark, data_dir).catalog().dimension()


def order_header_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate headers to one per order and flag orders that were loaded with conflicting values."""
    return build_header_snapshot(Tables(spark, data_dir).headers())


def ingest_pending_messages(
    warehouse: Warehouse, tables: Tables, max_messages: int | None = None
) -> None:
    """Run streaming ingestion until every message in ``line_messages`` has been consumed."""
    ingest = Ingest(
        warehouse.folder / "ingest", warehouse.facts, tables.catalog(), tables.headers
    )
    ingest.start(
        ParquetTopic(tables.location("line_messages")), max_messages=max_messages
    ).awaitTermination()


def stream_enrich(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_messages: int | None = None,
) -> DataFrame:
    """Stream the topic into the fact table, up to ``max_messages`` per micro-batch, and return the table."""
    warehouse = Warehouse(resolve_output_folder(spark, out))
    ingest_pending_messages(warehouse, Tables(spark, data_dir), max_messages)
    return warehouse.facts.read()


def ingest_order_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream records from landed files into the topic and return each record's route."""
    warehouse = Warehouse(resolve_output_folder(spark, out))
    router = FileRouter(warehouse.folder / "file_router", warehouse.topic)
    router.start(Tables(spark, data_dir).stream("order_file_lines")).awaitTermination()
    return router.records().select("file_name", "line_no", "route", *LINE_FIELDS)


def stream_wait_for_headers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join the line and header streams and report whether each line matched a header within one hour."""
    tables = Tables(spark, data_dir)
    joiner = LineHeaderJoiner(resolve_output_folder(spark, out) / "header_wait")
    joiner.start(
        tables.stream("order_lines"), tables.stream("order_headers")
    ).awaitTermination()
    joiner.expire_waiting()
    return joiner.decided().select(
        "order_id", "product_id", "event_time", "outcome", "header_id", "user_id"
    )


def backfill_order_lines(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batch_id: str = "backfill",
    now: datetime | None = None,
) -> DataFrame:
    """Enrich the backlog of typed lines in one batch, quarantine those that fail, and return the fact rows.

    Missing event times are filled with ``now``, which defaults to the current time.
    """
    tables = Tables(spark, data_dir)
    return Warehouse(resolve_output_folder(spark, out)).backfill(
        tables.lines(), tables.headers(), tables.catalog(), batch_id, now
    )


def backfill_set_aside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that a backfill would quarantine, with the reason for each."""
    tables = Tables(spark, data_dir)
    return enrich_lines(
        tables.lines(),
        get_first_headers(tables.headers()),
        tables.catalog().dimension(),
        utc_now(),
    )[1]


def unmatched_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header is missing or arrived after some of their lines."""
    tables = Tables(spark, data_dir)
    return reconcile.find_orders_with_unmatched_lines(tables.lines(), tables.headers())


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered products that fail the catalog lookup, with the reason for each."""
    tables = Tables(spark, data_dir)
    return tables.catalog().unknown_products(tables.lines())


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's messages by ingestion outcome."""
    tables = Tables(spark, data_dir)
    dimension = materialize(tables.catalog().dimension())
    return reconcile.count_daily_message_outcomes(
        tables.read("line_messages"), tables.headers(), dimension
    )


def evolve_fact_schema(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    column: str = "channel",
    default: str = "unknown",
) -> DataFrame:
    """Add a column for a new message field without rewriting the table, ingest, and return daily counts per value."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(resolve_output_folder(spark, out))
    warehouse.load_history(tables.facts())
    warehouse.facts.add_column(column, TEXT, default)
    ingest_pending_messages(warehouse, tables)
    grouped_facts = warehouse.facts.read().groupBy(
        utc_date("event_time").alias("event_date"), column
    )
    return grouped_facts.agg(
        count("*").alias("line_count"), count_distinct("order_id").alias("order_count")
    )


def repair_unknown_products(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill product attributes on stored facts from late-arriving catalog entries and report results per product."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(resolve_output_folder(spark, out))
    warehouse.load_history(tables.facts())
    return warehouse.facts.repair_unknown_products(
        materialize(tables.catalog().dimension())
    )
