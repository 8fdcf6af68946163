"""Inventory calculations from stock counts, deliveries and sales: stock on hand, stock status and purchase planning.

Each fact row reduces stock by one unit. A stock count reflects all movements up to and including its timestamp.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from aislewise.functions.times import instant, utc_date, utc_now
from aislewise.operators.joins import lookup_join
from aislewise.operators.sales import count_lines
from aislewise.session import materialize


@dataclass(frozen=True)
class StockPolicy:
    """Replenishment settings. ``recent_days`` is the demand lookback window; ``lead_days`` the delivery lead time."""

    recent_days: int = 28
    lead_days: int = 2
    # Safety stock in standard deviations of demand; 1.65 gives a 95% cycle service level.
    safety_factor: float = 1.65
    overstock_days: int = 56
    # Minimum recent units sold and minimum days since the first sale required to raise a warning.
    least_units: int = 7
    least_days: int = 7


DEFAULT_POLICY = StockPolicy()


@dataclass(frozen=True)
class RecentDays:
    """The policy's lookback window, capped at the fact table's date range. ``end`` is exclusive."""

    end: date
    count: int

    @classmethod
    def of(cls, facts: DataFrame, policy: StockPolicy) -> "RecentDays":
        min_date, max_date = facts.agg(
            utc_date(F.min("event_time")), utc_date(F.max("event_time"))
        ).first()
        if max_date is None:
            return cls(utc_now().date() + timedelta(days=1), 1)
        return cls(
            max_date + timedelta(days=1),
            min(policy.recent_days, (max_date - min_date).days + 1),
        )

    def hold(self) -> Column:
        return col("event_time") >= instant(self.end - timedelta(days=self.count))


def filter_valid_levels(levels: DataFrame) -> DataFrame:
    return levels.dropna().filter(col("on_hand") >= 0)


def filter_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(col("product_id").isNotNull() & (col("quantity") > 0))


def aggregate_stock_counts(levels: DataFrame) -> DataFrame:
    """Return ``counted_units`` per product and ``counted_at``, summing the latest entry for each location."""
    by_location = filter_valid_levels(levels).groupBy(
        "product_id", "counted_at", "location_id"
    )
    location_counts = by_location.agg(max_by("on_hand", "level_id").alias("on_hand"))
    return location_counts.groupBy("product_id", "counted_at").agg(
        F.sum("on_hand").alias("counted_units")
    )


def compute_stock_on_hand(
    facts: DataFrame, levels: DataFrame, deliveries: DataFrame, as_of: datetime | date
) -> DataFrame:
    """Return each product's latest stock count, units received and sold since, ``on_hand`` and ``on_order``.

    Covers products found in any input table, using only events strictly before ``as_of``. For products without a
    stock count, every measure except ``on_order`` is null.
    """

    def is_before_cutoff(timestamp_col: str) -> Column:
        return coalesce(col(timestamp_col) < instant(as_of), lit(False))

    eligible_count_time = when(is_before_cutoff("counted_at"), col("counted_at"))
    counts = aggregate_stock_counts(levels).groupBy("product_id")
    counts = counts.agg(
        F.max(eligible_count_time).alias("counted_at"),
        max_by("counted_units", eligible_count_time).alias("counted_units"),
    )
    counts = materialize(counts)

    pending_units = when(
        is_before_cutoff("ordered_at") & ~is_before_cutoff("received_at"),
        col("quantity"),
    ).alias("awaited")
    movements = [
        facts.select("product_id", col("event_time").alias("at"), lit(1).alias("sold")),
        filter_valid_deliveries(deliveries).select(
            "product_id", col("received_at").alias("at"), "quantity", pending_units
        ),
        counts.select("product_id"),
    ]
    movements = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), movements
    )

    def sum_since_count(units_col: str) -> Column:
        total = F.sum(
            when(
                is_before_cutoff("at") & (col("at") > col("counted_at")), col(units_col)
            )
        )
        return when(col("counted_at").isNotNull(), zeroifnull(total))

    by_product = lookup_join(movements, counts, "product_id", "left").groupBy(
        "product_id", "counted_at", "counted_units"
    )
    return by_product.agg(
        sum_since_count("quantity").alias("received_units"),
        sum_since_count("sold").alias("sold_units"),
        (
            col("counted_units") + sum_since_count("quantity") - sum_since_count("sold")
        ).alias("on_hand"),
        zeroifnull(F.sum("awaited")).alias("on_order"),
    )


def compute_stock_indicators(
    facts: DataFrame,
    stock: DataFrame,
    lookback: RecentDays,
    policy: StockPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute recent demand, reorder point, days of cover and ``status`` for each :func:`compute_stock_on_hand` row.

    The reorder point is lead-time demand plus safety stock. Warnings are suppressed for products that are
    ``uncounted``, ``new``, ``idle`` (no recent sales) or ``slow`` (too few). For the rest, the status is ``stockout``
    if nothing is on hand, ``reorder`` if stock plus open orders is below the reorder point, ``overstock`` if days of
    cover exceed ``overstock_days``, and ``ok`` otherwise.
    """
    units_in_window = when(col("day").isNotNull(), col("units"))
    daily_sales = facts.groupBy(
        "product_id", when(lookback.hold(), utc_date("event_time")).alias("day")
    )
    daily_sales = daily_sales.agg(
        F.count("*").alias("units"), F.min("event_time").alias("first_sold")
    )
    demand = daily_sales.groupBy("product_id").agg(
        F.sum(units_in_window).alias("recent_units"),
        F.sum(F.pow(units_in_window, 2)).alias("squares"),
        F.min("first_sold").alias("first_sold"),
    )

    recent_units = zeroifnull("recent_units")
    on_hand = col("on_hand")
    daily_mean = recent_units / lookback.count
    daily_stddev = sqrt(
        greatest(
            zeroifnull("squares") / lookback.count - daily_mean * daily_mean, lit(0.0)
        )
    )
    reorder_point = ceil(
        daily_mean * policy.lead_days
        + daily_stddev * (policy.safety_factor * policy.lead_days**0.5)
    )
    days_of_cover = try_divide(
        when(on_hand < 0, 0).otherwise(on_hand) * lookback.count, recent_units
    )
    status = (
        when(on_hand.isNull(), "uncounted")
        .when(
            datediff(lit(lookback.end), utc_date("first_sold")) < policy.least_days,
            "new",
        )
        .when(recent_units == 0, "idle")
        .when(recent_units < policy.least_units, "slow")
        .when(on_hand <= 0, "stockout")
        .when(on_hand + col("on_order") < reorder_point, "reorder")
        .when(days_of_cover > policy.overstock_days, "overstock")
        .otherwise("ok")
    )
    return stock.join(demand, "product_id", "left").select(
        "product_id",
        recent_units.alias("recent_units"),
        daily_mean.alias("daily_units"),
        "on_hand",
        "on_order",
        reorder_point.alias("reorder_point"),
        days_of_cover.alias("days_of_cover"),
        status.alias("status"),
    )


def build_purchase_plan(
    facts: DataFrame, indicators: DataFrame, lookback: RecentDays, forecast: DataFrame
) -> DataFrame:
    """Compute the ``order_units`` each recently sold product needs to cover its forecast plus its reorder point.

    ``forecast`` holds ``predicted_lines`` per department and future day. Each product is assigned to the department
    in which it sold most, and that department's forecast is allocated in proportion to recent sales. The quantity is
    null for products without a stock count.
    """
    sales = count_lines(
        facts.filter(lookback.hold()), "product_id", "department"
    ).groupBy("product_id")
    primary_department = F.min(struct(-col("line_count"), "department"))[
        "department"
    ].alias("department")
    products = materialize(sales.agg(primary_department).join(indicators, "product_id"))
    dept_totals = products.groupBy("department").agg(
        F.sum("recent_units").alias("department_units")
    )
    dept_forecasts = forecast.groupBy("department").agg(
        F.sum("predicted_lines").alias("department_forecast")
    )

    demand_share = col("recent_units") / col("department_units")
    forecast_units = demand_share * col("department_forecast")
    shortfall = (
        ceil(forecast_units + col("reorder_point")) - col("on_hand") - col("on_order")
    )
    return lookup_join(
        products,
        materialize(dept_totals.join(dept_forecasts, "department")),
        "department",
    ).select(
        "product_id",
        "department",
        demand_share.alias("demand_share"),
        "department_forecast",
        forecast_units.alias("forecast_units"),
        "on_hand",
        "on_order",
        "reorder_point",
        when(shortfall < 0, 0).otherwise(shortfall).alias("order_units"),
    )
