"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from aislewise.session import create_scratch_folder
from aislewise.sources.folders import Folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, identified by the component's minimum node.

    ``edges`` has two columns of the same orderable type. Self-loops and edges with a null endpoint are ignored. The
    number of iterations is logarithmic in component size, and each is checkpointed to shared storage. Neighbours are
    never collected: they are reduced to a minimum map-side, then joined back with a join Spark can split on skew.
    """
    src, dst = (col(name) for name in edges.columns)
    canonical_edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    folder = create_scratch_folder(edges.sparkSession)
    current_edges = _checkpoint(canonical_edges.distinct(), folder / "pairs")
    while True:
        non_root_nodes = _checkpoint(
            _nodes_with_lower_neighbour(current_edges), folder / "followers"
        )
        if non_root_nodes.filter(col("degree") > 1).isEmpty():
            roots = current_edges.select("low").distinct().select("low", "low")
            return current_edges.union(roots).toDF("node", "component")
        previous_folder = folder
        folder = create_scratch_folder(edges.sparkSession)
        large_star_edges = _checkpoint(
            _large_star(current_edges, non_root_nodes), previous_folder / "lifted"
        )
        min_neighbours = _checkpoint(
            large_star_edges.groupBy("high").agg(F.min("low").alias("lowest")),
            previous_folder / "lowest",
        )
        current_edges = _checkpoint(
            _small_star(large_star_edges, min_neighbours), folder / "pairs"
        )
        previous_folder.discard()


def _checkpoint(df: DataFrame, folder: Folder) -> DataFrame:
    folder.write_rows(df)
    return folder.read_rows(df.schema)


def _nodes_with_lower_neighbour(edges: DataFrame) -> DataFrame:
    """Return nodes with a lower neighbour. If all have degree 1, every component is a star around its minimum node."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    node_stats = endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )
    return node_stats.filter(col("lowest") < col("node"))


def _large_star(edges: DataFrame, non_root_nodes: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(non_root_nodes, col("low") == col("node"), "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    src = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(src.alias("high"), col("lowest").alias("low"))
        .distinct()
    )
