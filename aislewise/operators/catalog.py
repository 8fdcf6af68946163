"""The product catalog: products, aisles and departments, and the product dimension built from them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from aislewise.operators.joins import lookup_join
from aislewise.schemas import PRODUCT_TEXT_COLUMNS


@dataclass(frozen=True)
class Catalog:
    """The three catalog tables, each with one row per id. A product may reference a missing aisle or department."""

    products: DataFrame
    aisles: DataFrame
    departments: DataFrame

    def dimension(self) -> DataFrame:
        """Return the name, aisle and department of every product whose aisle and department both exist."""
        with_aisle = lookup_join(self.products, self.aisles, "aisle_id")
        return lookup_join(with_aisle, self.departments, "department_id").select(
            "product_id", *PRODUCT_TEXT_COLUMNS
        )

    def records(self) -> DataFrame:
        """Union the three tables, tagging each record with its source ``catalog_file``."""

        def to_records(name: str, table: DataFrame) -> DataFrame:
            return table.toDF("record_id", "record_name", *table.columns[2:]).select(
                lit(name).alias("catalog_file"), "*"
            )

        category_records = to_records("aisles", self.aisles).unionByName(
            to_records("departments", self.departments)
        )
        return to_records("products", self.products).unionByName(
            category_records, allowMissingColumns=True
        )

    def unknown_products(self, lines: DataFrame) -> DataFrame:
        """Return the products in ``lines`` missing from :meth:`dimension`, with the reason and affected line count."""
        product_stats = (
            lines.filter(col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(
                count("*").alias("line_count"),
                count_distinct("order_id").alias("order_count"),
                F.max("event_time").alias("last_seen"),
            )
        )
        match_flags = self.products.withColumn("has_product", lit(True))
        for table, join_key, flag in (
            (self.aisles, "aisle_id", "has_aisle"),
            (self.departments, "department_id", "has_department"),
        ):
            match_flags = lookup_join(
                match_flags,
                table.select(join_key, lit(True).alias(flag)),
                join_key,
                "left",
            )
        reason = (
            when(col("has_product").isNull(), "no_product")
            .when(col("has_aisle").isNull(), "no_aisle")
            .when(col("has_department").isNull(), "no_department")
        )
        with_reason = product_stats.join(match_flags, "product_id", "left").withColumn(
            "reason", reason
        )
        return with_reason.filter(col("reason").isNotNull()).select(
            "product_id", "reason", "line_count", "order_count", "last_seen"
        )
