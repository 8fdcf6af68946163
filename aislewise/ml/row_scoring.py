"""Batch scoring of independent rows within a Spark task, using vectorized tree traversal."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Trees:
    """A forest stored as flat node arrays.

    Node ``n`` has right child ``children[2n]`` and left child ``children[2n + 1]``. A leaf points to itself.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, saved_nodes: DataFrame, depth: int) -> Trees:
        """Read the node table of a saved forest. Node ids start at 0 in each tree."""
        threshold = get("nodeData.split.leftCategoriesOrThreshold", 0).alias(
            "threshold"
        )
        nodes = saved_nodes.select(
            "treeID", "nodeData.*", "nodeData.split.featureIndex", threshold
        ).toArrow()
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        ids, right, left, features, thresholds = (
            nodes[name].to_numpy()
            for name in ("id", "rightChild", "leftChild", "featureIndex", "threshold")
        )
        root_offsets = np.arange(len(ids)) - ids
        children = np.column_stack(
            [root_offsets + np.where(child < 0, ids, child) for child in (right, left)]
        )
        weights = np.stack(nodes["impurityStats"].to_numpy())
        # A tree with an empty bootstrap sample is a single zero-weight leaf and contributes no vote.
        totals = weights.sum(axis=1, keepdims=True)
        class_probs = weights / np.where(totals > 0, totals, 1)
        return cls(
            np.unique(root_offsets),
            features.clip(0).astype(np.intp),
            thresholds,
            children.ravel(),
            class_probs,
            depth,
        )

    def probabilities(self, *inputs: pa.Array) -> pa.Array:
        """Return each row's probability of label 1. Votes are summed in tree order to match MLlib bit for bit."""
        values = np.column_stack([column.to_numpy() for column in inputs]).ravel()
        row_offsets = np.arange(0, len(values), len(inputs))
        votes = np.zeros((len(row_offsets), 2))
        for root in self.roots:
            nodes = np.full(len(row_offsets), root)
            for _ in range(self.depth):
                goes_left = (
                    values[row_offsets + self.features[nodes]] <= self.thresholds[nodes]
                )
                nodes = self.children[2 * nodes + goes_left]
            votes += self.shares.take(nodes, axis=0)
        return pa.array(votes[:, 1] / votes.sum(axis=1))
