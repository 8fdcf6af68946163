"""Arrow functions that count and rank customer purchases within a single Spark partition."""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each ranked column to the number of top values to keep per customer; None keeps all.
Limits = Mapping[str, int | None]

_LINES_AT_ONCE = 1 << 20


def build_ranking_ddl(limits: Limits) -> str:
    """Build the DDL for the fields after ``user_id``: each column's values, most purchased first, and line counts."""
    return ", ".join(
        f"{name} array<string>, {name}_lines array<bigint>" for name in limits
    )


def rank_lines(
    batches: Iterator[pa.RecordBatch], limits: Limits
) -> Iterator[pa.RecordBatch]:
    """Build one ranking per customer. Only aggregated counts are retained between chunks of order lines."""
    counts = {name: [] for name in limits}
    for lines in _chunk_batches(batches):
        ones = np.ones(len(lines), np.int64)
        for name in limits:
            counts[name] = [
                _sum_entries(
                    [*counts[name], _entries(lines["user_id"], lines[name], ones)]
                )
            ]
    yield from _build_rankings(counts, limits)


def merge_rankings(
    batches: Iterator[pa.RecordBatch], limits: Limits
) -> Iterator[pa.RecordBatch]:
    """Merge partial rankings into one ranking per customer."""
    counts = {name: [] for name in limits}
    for batch in batches:
        for name in limits:
            user_ids = batch["user_id"].take(pc.list_parent_indices(batch[name]))
            counts[name].append(
                _entries(
                    user_ids, batch[name].flatten(), batch[f"{name}_lines"].flatten()
                )
            )
    yield from _build_rankings(
        {name: tables and [_sum_entries(tables)] for name, tables in counts.items()},
        limits,
    )


def merge_shares(
    batches: Iterator[pa.RecordBatch], limits: Limits
) -> Iterator[pa.RecordBatch]:
    """Merge the partial rankings flagged by ``is_share`` and pass complete rankings through unchanged."""
    partial_rankings = []
    for batch in batches:
        rankings = batch.drop_columns("is_share")
        is_partial = batch["is_share"]
        if is_partial.true_count:
            partial_rankings.append(rankings.filter(is_partial))
        yield rankings.filter(pc.invert(is_partial))
    for merged in merge_rankings(partial_rankings, limits):
        yield merged.cast(partial_rankings[0].schema)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _LINES_AT_ONCE:
            yield pa.Table.from_batches(chunk)
            chunk = []
    if chunk:
        yield pa.Table.from_batches(chunk)


def _entries(
    user_ids: pa.Array, values: pa.Array, lines: pa.Array | np.ndarray
) -> pa.Table:
    return pa.table({"user_id": user_ids, "value": values, "lines": lines})


def _sum_entries(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by(["user_id", "value"], use_threads=False)
        .aggregate([("lines", "sum")])
    )
    return _entries(sums["user_id"], sums["value"], sums["lines_sum"])


def _build_rankings(
    counts: Mapping[str, list[pa.Table]], limits: Limits
) -> Iterator[pa.RecordBatch]:
    """Build the ranking batch. Every customer has counts for every column, so the arrays align when sorted by id."""
    columns = {}
    for name, limit in limits.items():
        for entries in counts[name]:
            columns["user_id"], columns[name], columns[f"{name}_lines"] = (
                _get_top_values(entries, limit)
            )
    if columns:
        yield pa.record_batch(columns)


def _get_top_values(
    entries: pa.Table, limit: int | None
) -> tuple[pa.Array, pa.ListArray, pa.ListArray]:
    """Return customer ids with their top values and line counts, by descending count with ties broken by code point."""
    user_ids, values, line_counts = (
        column.combine_chunks() for column in entries.columns
    )
    user_ranks = _dense_rank(user_ids)
    indices = np.lexsort([_dense_rank(values), -line_counts.to_numpy(), user_ranks])
    sizes = np.bincount(user_ranks)
    starts = np.cumsum(sizes) - sizes
    distinct_user_ids = user_ids.take(indices[starts])
    if limit is not None:
        indices, sizes = indices[
            np.arange(len(indices)) - np.repeat(starts, sizes) < limit
        ], np.minimum(sizes, limit)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return distinct_user_ids, *(
        pa.ListArray.from_arrays(offsets, column.take(indices))
        for column in (values, line_counts)
    )


def _dense_rank(values: pa.Array) -> np.ndarray:
    """Return zero-based dense ranks, nulls first, using the smallest dtype because it sorts fastest."""
    encoded = values.dictionary_encode(null_encoding="encode")
    ranks = pc.rank(encoded.dictionary, null_placement="at_start").to_numpy() - 1
    return ranks.astype(np.min_scalar_type(len(ranks)))[encoded.indices.to_numpy()]
