"""Prefix scans over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, zeroifnull


def exclusive_scan(
    df: DataFrame,
    group_col: str,
    chunk_col: str,
    order_cols: Sequence[str],
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums (0 if none) and maxima (null if none) over the preceding rows of each group.

    ``sums`` and ``maxima`` map output column names to input column names. Rows are ordered by ``chunk_col``, then
    ``order_cols``; ``group_col`` and ``chunk_col`` must not contain nulls. Chunks are scanned in parallel and only
    their totals are combined, so no window partition holds more than one chunk of a group's rows.
    """
    aggs = {name: (F.sum, column) for name, column in sums.items()}
    aggs |= {name: (F.max, column) for name, column in (maxima or {}).items()}
    chunk_window = (
        Window.partitionBy(group_col)
        .orderBy(chunk_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_window = (
        Window.partitionBy(group_col, chunk_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    totals = df.groupBy(group_col, chunk_col).agg(
        *[agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items()]
    )
    chunk_prefixes = totals.withColumns(
        {name: agg_fn(name).over(chunk_window) for name, (agg_fn, _) in aggs.items()}
    )
    results = {}
    for name, (agg_fn, column) in aggs.items():
        row_prefix = agg_fn(column).over(row_window)
        results[name] = (
            zeroifnull(name) + zeroifnull(row_prefix)
            if name in sums
            else greatest(name, row_prefix)
        )
    return df.join(chunk_prefixes.hint("merge"), [group_col, chunk_col]).withColumns(
        results
    )
