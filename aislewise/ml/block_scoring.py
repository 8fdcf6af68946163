"""Score a block of customers against their shared candidate pool within a single Spark task.

Each feature describes either the customer or the product, so a pair reaches a leaf if and only if both satisfy their
respective split conditions. Evaluating each side once and multiplying the two matrices gives the forest's
probability for all pairs in a block, without traversing every tree for every pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANKED_SCHEMA = "user_id bigint, product_ids array<bigint>, probabilities array<double>"

# Votes quantized to this step sum exactly in any order, so identical features always give identical scores.
_VOTE_STEP = 2.0**-42
_LEAF_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Leaves:
    """Bounds and votes of a forest's leaves. A row reaches a leaf if ``above < value <= up_to`` for every feature."""

    above: dict[str, np.ndarray]
    up_to: dict[str, np.ndarray]
    votes: np.ndarray
    tree_count: int

    @classmethod
    def from_nodes(cls, saved_nodes: DataFrame, features: Sequence[str]) -> Leaves:
        """Extract the leaves from a saved forest's node table. Assumes parents have lower ids than their children."""
        nodes = saved_nodes.select("treeID", "nodeData.*").toArrow()
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        unbounded = np.tile([-np.inf, np.inf], (len(features), 1))
        pending_bounds = {}
        leaf_bounds = []
        class_counts = []
        for node in nodes.select(
            ["id", "leftChild", "rightChild", "split", "impurityStats"]
        ).to_pylist():
            bounds = pending_bounds.pop(node["id"], unbounded)
            if node["leftChild"] < 0:
                leaf_bounds.append(bounds)
                class_counts.append(node["impurityStats"])
                continue
            feature_idx, (threshold,) = (
                node["split"]["featureIndex"],
                node["split"]["leftCategoriesOrThreshold"],
            )
            left, right = bounds.copy(), bounds.copy()
            left[feature_idx, 1] = right[feature_idx, 0] = threshold
            pending_bounds |= {node["leftChild"]: left, node["rightChild"]: right}

        # A tree with an empty bootstrap sample is a single zero-weight leaf and is excluded from the average.
        weights = np.sum(class_counts, axis=1)
        leaf_probs = np.array(class_counts)[:, 1] / np.where(weights > 0, weights, 1)
        lower_bounds, upper_bounds = (
            dict(zip(features, side)) for side in np.transpose(leaf_bounds).copy()
        )
        tree_count = len(nodes["treeID"].unique()) - int(np.sum(weights == 0))
        return cls(
            lower_bounds,
            upper_bounds,
            np.round(leaf_probs / _VOTE_STEP) * _VOTE_STEP,
            tree_count,
        )

    @cached_property
    def _ranges(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Map each feature to its upper bin edges and a bitmask of matching leaves for each bin."""
        ranges = {}
        for name, lower_bounds in self.above.items():
            edges = np.unique(
                np.concatenate([lower_bounds, self.up_to[name], [np.inf, np.nan]])
            )[:, None]
            ranges[name] = edges.ravel(), np.packbits(
                (edges > lower_bounds) & (edges <= self.up_to[name]), axis=1
            )
        return ranges

    def reached(self, rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a bitmask of matching leaves for each group of rows, and each row's group index.

        Only features present in ``rows`` are checked. Rows share a group if no split threshold separates them.
        """
        feature_bins = {
            name: self._ranges[name] for name in rows.type.names if name in self._ranges
        }
        bin_indices = [
            np.searchsorted(edges, rows.field(name).to_numpy())
            for name, (edges, _) in feature_bins.items()
        ]
        group_keys = np.ravel_multi_index(
            bin_indices, [len(edges) for edges, _ in feature_bins.values()]
        )
        _, first_indices, group_indices = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        leaf_masks = [
            bits[indices[first_indices]]
            for (_, bits), indices in zip(feature_bins.values(), bin_indices)
        ]
        return reduce(np.bitwise_and, leaf_masks), group_indices

    def probabilities(
        self, customers: pa.StructArray, products: pa.StructArray
    ) -> np.ndarray:
        """Return a probability matrix with one row per customer and one column per product."""
        (customer_bits, customer_groups), (product_bits, product_groups) = self.reached(
            customers
        ), self.reached(products)
        shared_bits = np.bitwise_or.reduce(customer_bits) & np.bitwise_or.reduce(
            product_bits
        )
        reachable_leaves = np.flatnonzero(np.unpackbits(shared_bits))
        customer_mask, product_mask = (
            np.unpackbits(bits, axis=1) for bits in (customer_bits, product_bits)
        )
        total = np.zeros((len(customer_mask), len(product_mask)))
        for start in range(0, len(reachable_leaves), _LEAF_BATCH_SIZE):
            leaves = reachable_leaves[start : start + _LEAF_BATCH_SIZE]
            votes = customer_mask.take(leaves, axis=1) * self.votes[leaves]
            total += votes @ product_mask.take(leaves, axis=1).astype(float).T
        return (total / self.tree_count)[customer_groups].take(product_groups, axis=1)


def rank_blocks(
    batches: Iterator[pa.RecordBatch], leaves: Leaves, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per customer, listing the top ``length`` pool products excluding their favourites."""
    for batch in batches:
        for customers, pool in zip(batch["customers"], batch["pool"]):
            yield _rank_block(
                customers.values, pool.values.sort(by="product_id"), leaves, length
            )


def _rank_block(
    customers: pa.StructArray, pool: pa.StructArray, leaves: Leaves, length: int
) -> pa.RecordBatch:
    scores = leaves.probabilities(customers, pool)

    names = pool.field("product_name")
    favourites = customers.field("top_products")
    name_indices, favourite_indices = (
        pc.index_in(texts, names).fill_null(-1).to_numpy()
        for texts in (names, favourites.flatten())
    )
    customer_indices = np.repeat(
        np.arange(len(customers)), favourites.value_lengths().fill_null(0).to_numpy()
    )
    # Favourites missing from the pool have index -1 and map to the extra last column.
    is_favourite = np.zeros((len(customers), len(pool) + 1), bool)
    is_favourite[customer_indices, favourite_indices] = True
    scores[is_favourite.take(name_indices, axis=1)] = -1

    # Hundreds of products can tie, so repeated argmax is cheaper than sorting for a small top-k. Ties keep pool order.
    row_indices = np.arange(len(customers))
    shape = (len(customers), min(length, len(pool)))
    top_indices = np.empty(shape, np.intp)
    top_scores = np.empty(shape)
    for rank in range(shape[1]):
        product_indices = scores.argmax(axis=1)
        top_indices[:, rank], top_scores[:, rank] = (
            product_indices,
            scores[row_indices, product_indices],
        )
        scores[row_indices, product_indices] = -1
    is_valid = top_scores >= 0
    offsets = np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32)
    return pa.record_batch(
        {
            "user_id": customers.field("user_id"),
            "product_ids": pa.ListArray.from_arrays(
                offsets, pool.field("product_id").take(top_indices[is_valid])
            ),
            "probabilities": pa.ListArray.from_arrays(offsets, top_scores[is_valid]),
        }
    )
