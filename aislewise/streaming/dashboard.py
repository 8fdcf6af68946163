"""The sales dashboard, updated incrementally from the stream of fact rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from aislewise.errors import InvalidDataError
from aislewise.functions.ratios import rounded_ratio
from aislewise.operators import sales
from aislewise.operators.filters import NO_FILTER, Selection
from aislewise.session import cached
from aislewise.sources.folders import Folder
from aislewise.sources.versions import Snapshot, VersionStore
from aislewise.streaming import runner
from aislewise.streaming.totals import is_new_group, with_batch_time

REFRESH_INTERVAL = "3 seconds"


class LiveDashboard:
    """Publishes the panels after every micro-batch. Refresh cost scales with the new rows, not the table size.

    Distinct orders and customers are counted as described in :mod:`aislewise.streaming.totals`. The counts are valid
    for one filter only; :class:`aislewise.streaming.open_dashboard.AdHocDashboard` supports arbitrary filters.
    """

    def __init__(
        self, folder: Folder, fact_filter: Selection = NO_FILTER, top_products: int = 10
    ):
        self._folder = folder
        self._selection = fact_filter
        self._top_products = top_products
        self._tallies = Snapshot(folder / "tallies")
        self._figures = Snapshot(folder / "figures")
        self._latest = Snapshot(folder / "latest_lines")

    def start(
        self, facts: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> list[StreamingQuery]:
        """Start one query for the metrics and one for the latest lines. A folder's filter is fixed on first start."""
        filter_store = VersionStore(self._folder / "selection")
        if not filter_store.latest():
            filter_store.publish_notes(self._selection.notes())
        if filter_store.notes() != self._selection.notes():
            raise InvalidDataError(
                f"{self._folder.path} holds the counts of another selection: {filter_store.notes()}"
            )
        group_counts = (
            with_batch_time(self._selection.dates_only().apply(facts))
            .select(inline(self._groups_of_line()), "batch_time")
            .groupBy("tally", "item", "order_id", "user_id")
            .agg(count("*").alias("lines"), is_new_group())
        )
        lines = self._selection.apply(facts).select(*sales.LATEST_LINE_COLUMNS)
        return [
            runner.start(
                group_counts,
                self._count,
                self._folder / "tallies",
                every,
                "update",
                large_state=True,
            ),
            runner.start(
                lines, self._keep_latest, self._folder / "latest_lines", every
            ),
        ]

    def figures(self) -> DataFrame:
        """Return the published metrics as a (panel, item, amount) table."""
        return self._figures.read()

    def panels(self) -> sales.Dashboard:
        """Return the current panels, each as a separate DataFrame."""
        return build_dashboard_panels(
            self._tallies.read(), self._latest.read(), self._top_products
        )

    def _groups_of_line(self) -> Column:
        """Return a line's grouping keys. Keys with IDs are used for distinct counts, the others for line counts."""

        def build_key(metric: str, item: Column, *id_cols: str) -> Column:
            id_fields = [
                when(lit(name in id_cols), col(name)).alias(name)
                for name in ("order_id", "user_id")
            ]
            return struct(lit(metric).alias("tally"), item.alias("item"), *id_fields)

        department_key = build_key("department", col("department"))
        all_keys = array(
            department_key,
            build_key("product", col("product_name")),
            build_key("hour", col("hour").cast("string"), "order_id"),
            build_key("kpi", lit("line_count")),
            build_key("kpi", lit("order_count"), "order_id"),
            build_key("kpi", lit("customer_count"), "user_id"),
            build_key("kpi", lit("basket_count"), "order_id", "user_id"),
        )
        return when(self._selection.condition(), all_keys).otherwise(
            array(department_key)
        )

    def _count(self, group_counts: DataFrame, batch: str) -> None:
        is_line_count = col("order_id").isNull() & col("user_id").isNull()
        updates = group_counts.groupBy("tally", "item").agg(
            F.max(when(is_line_count, col("lines"))).alias("lines"),
            count_if("is_new").alias("amount"),
        )
        with cached(updates):
            if self._tallies.exists():
                updates = updates.unionByName(
                    self._tallies.read(), allowMissingColumns=True
                )
            counts = updates.groupBy("tally", "item").agg(
                coalesce(F.max("lines"), F.sum("amount")).alias("amount")
            )
            # A product's cumulative count is re-emitted whenever it is sold, so only the top products need to be stored.
            is_product = col("tally") == "product"
            top_product_counts = (
                counts.filter(is_product)
                .orderBy(desc("amount"), "item")
                .limit(self._top_products)
            )
            self._tallies.replace(
                counts.filter(~is_product)
                .unionByName(top_product_counts)
                .repartition(1),
                batch,
            )
        panels = build_dashboard_panels(
            self._tallies.read(), top_products=self._top_products
        )
        self._figures.replace(panels.figures().coalesce(1), batch)

    def _keep_latest(self, lines: DataFrame, batch: str) -> None:
        if self._latest.exists():
            lines = lines.unionByName(self._latest.read().drop("recency_rank"))
        self._latest.replace(sales.latest_lines(lines), batch)


def build_dashboard_panels(
    counts: DataFrame,
    latest_lines: DataFrame | None = None,
    top_products: int = 10,
    with_facets: bool = False,
) -> sales.Dashboard:
    """Build the dashboard panels from aggregated (tally, item, amount) rows."""

    def get_counts(
        metric: str, item_col: str = "item", amount_col: str = "amount"
    ) -> DataFrame:
        return (
            counts.filter(col("tally") == metric)
            .drop("tally")
            .toDF(item_col, amount_col)
        )

    def get_kpi(name: str) -> Column:
        return coalesce(F.max(when(col("item") == name, col("amount"))), lit(0))

    kpis = get_counts("kpi").agg(
        *[
            get_kpi(name).alias(name)
            for name in ("order_count", "line_count", "customer_count")
        ],
        rounded_ratio(get_kpi("line_count"), get_kpi("basket_count")).alias(
            "avg_basket"
        ),
    )
    return sales.Dashboard(
        kpis=kpis,
        top_products=sales.rank_by_line_count(
            get_counts("product", "product_name", "line_count"),
            "product_name",
            top_products,
        ),
        orders_by_hour=get_counts("hour", "hour", "order_count").withColumn(
            "hour", col("hour").cast("int")
        ),
        departments=sales.with_share_pct(
            get_counts("department", "department", "line_count")
        ),
        latest_lines=latest_lines,
        facets=get_counts("facet", "department", "line_count") if with_facets else None,
    )
