"""Streaming jobs for live views. Each job processes all available input and returns the resulting view.

Rerunning a job with the same ``out`` resumes from its checkpoint.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length
from pyspark.sql.streaming import StreamingQuery

from aislewise.operators.filters import NO_FILTER, Selection
from aislewise.operators.quality import DEFAULT_THRESHOLDS, Thresholds
from aislewise.session import resolve_output_folder, small_tasks
from aislewise.sources.tables import Tables
from aislewise.sources.topics import ParquetTopic
from aislewise.streaming.alerts import AnomalyAlerts
from aislewise.streaming.dashboard import LiveDashboard
from aislewise.streaming.intake import RateLimitedConsumer
from aislewise.streaming.open_dashboard import AdHocDashboard
from aislewise.streaming.runner import await_all
from aislewise.streaming.tail import MessageTail
from aislewise.streaming.totals import DailyKpis, ProductStats, Throughput, TopProducts
from aislewise.warehouse import Warehouse


def _read_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).stream("order_facts")


def _run_to_completion(
    start_query: Callable[[DataFrame], StreamingQuery], facts: DataFrame
) -> None:
    with small_tasks(facts.sparkSession):
        start_query(facts).awaitTermination()


def stream_live_dashboard(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTER,
    out: str | None = None,
) -> DataFrame:
    """Return all sales dashboard metrics."""
    view = LiveDashboard(resolve_output_folder(spark, out) / "dashboard", selection)
    await_all(*view.start(_read_fact_stream(spark, data_dir), every=None))
    return view.figures()


def stream_dashboard_selections(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Return metrics for each named filter (default: unfiltered), applied ad hoc after a single streaming job runs."""
    view = AdHocDashboard(resolve_output_folder(spark, out) / "open_dashboard")
    view.start(_read_fact_stream(spark, data_dir), every=None).awaitTermination()
    view.choose(selections or {"all": NO_FILTER})
    view.answer()
    return view.figures()


def _topic(spark: SparkSession, data_dir: str) -> ParquetTopic:
    return ParquetTopic(Tables(spark, data_dir).location("line_messages"))


def stream_recent_lines(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_messages: int | None = None,
    from_latest: bool = False,
) -> DataFrame:
    """Return the latest 50 raw messages, with the latest 10 flagged as ``shown``."""
    view = MessageTail(resolve_output_folder(spark, out) / "tail")
    view.start(
        _topic(spark, data_dir), None, max_messages, from_latest
    ).awaitTermination()
    return view.read()


def stream_paced_intake(
    spark: SparkSession,
    data_dir: str,
    max_messages: int,
    max_refreshes: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Consume up to ``max_messages`` per micro-batch. Return each message's size, batch number and post-batch lag."""
    consumer = RateLimitedConsumer(
        resolve_output_folder(spark, out) / "intake", max_messages
    )
    consumer.start(
        _topic(spark, data_dir), max_refreshes=max_refreshes
    ).awaitTermination()
    payload_bytes = length("payload").alias("payload_bytes")
    return consumer.read().select(
        "partition_id",
        "msg_offset",
        "msg_time",
        payload_bytes,
        "refresh_no",
        "lag_after",
    )


def stream_top_products(
    spark: SparkSession, data_dir: str, limit: int = 10, out: str | None = None
) -> DataFrame:
    """Return the best-selling product names in each department."""
    view = TopProducts(resolve_output_folder(spark, out) / "top_products", limit)
    _run_to_completion(view.start, _read_fact_stream(spark, data_dir))
    return view.read()


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return exact order, line and customer counts and average basket size per day."""
    view = DailyKpis(resolve_output_folder(spark, out) / "daily_kpis")
    _run_to_completion(view.start, _read_fact_stream(spark, data_dir))
    return view.read()


def stream_ingest_throughput(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the number of lines ingested per minute."""
    view = Throughput(resolve_output_folder(spark, out) / "throughput")
    _run_to_completion(view.start, _read_fact_stream(spark, data_dir))
    return view.read()


def stream_product_stats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the product mart incrementally and return it."""
    warehouse = Warehouse(resolve_output_folder(spark, out))
    view = ProductStats(warehouse.folder / "product_stats", warehouse.marts)
    _run_to_completion(
        view.start,
        Tables(spark, data_dir).stream(
            "order_facts", bytes_per_task=view.BATCH_BYTES_PER_TASK
        ),
    )
    return warehouse.marts.read("product_stats").drop("updated_at")


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    out: str | None = None,
) -> DataFrame:
    """Return each basket and customer that exceeded its threshold, with the time it was crossed."""
    view = AnomalyAlerts(resolve_output_folder(spark, out) / "alerts", thresholds)
    _run_to_completion(view.start, _read_fact_stream(spark, data_dir))
    return view.read()
