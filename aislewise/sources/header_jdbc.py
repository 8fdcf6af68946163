"""JDBC source for order headers."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from aislewise.schemas import HEADER_SCHEMA


@dataclass(frozen=True)
class JdbcHeaderReader:
    """A callable that reads the table's current contents, partitioned into ``connections`` ranges of ``order_id``."""

    spark: SparkSession
    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def __call__(self) -> DataFrame:
        bounds_query = f"SELECT MIN(order_id) AS lowest, MAX(order_id) AS highest FROM {self.table}"
        lower_bound, upper_bound = self._load({"query": bounds_query}).first()
        return self._load(self.scan_options(lower_bound, upper_bound)).select(
            *HEADER_SCHEMA.names
        )

    def scan_options(
        self, lower_bound: int | None, upper_bound: int | None
    ) -> dict[str, str]:
        """Build JDBC read options. Bounds only control partitioning: out-of-range and null order IDs are still read."""
        options = {
            "dbtable": self.table,
            "customSchema": HEADER_SCHEMA.toDDL(),
            "fetchsize": "10000",
        }
        if lower_bound is None:
            return options
        return options | {
            "partitionColumn": "order_id",
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }

    def _load(self, options: Mapping[str, str]) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**{**options, **self.properties, "url": self.url})
            .load()
        )
