"""Count tokens per document in unindexed flat files of token ids, where a separator terminates each document.

Files are split into blocks at fixed offsets and searched in parallel. A document may span many blocks, so a prefix
scan over per-block summaries determines where it starts.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)

from aislewise.errors import InvalidDataError
from aislewise.llm.scans import exclusive_scan
from aislewise.llm.tokens import to_list_array
from aislewise.session import materialize, get_parallelism

TOKENS_PER_BLOCK = 1 << 22
_BLOCKS_PER_CHUNK = 64


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-formatted path to an Arrow file system and the path within it."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?:(\w+):)?(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme or 'file'}://{authority}{quote(fs_path)}"
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document in the files at or under ``path``, reading token ids as NumPy dtype ``id_type``.

    The columns are ``file``, ``doc_no`` and ``start`` (both zero-based within the file), ``n_tokens`` (excluding the
    separator) and ``terminated``. Consecutive separators produce an empty document. Tokens after a file's last
    separator form an unterminated document, and trailing bytes that do not form a complete id are ignored. Empty files
    and directories produce no rows.
    """
    if (
        block_tokens < 1
        or not np.iinfo(id_type).min <= separator <= np.iinfo(id_type).max
    ):
        raise InvalidDataError(
            f"a block needs a token, and the separator must fit the type {id_type}"
        )
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    length = expr(f"length div {np.dtype(id_type).itemsize}")
    last_block = expr(f"(length - 1) div {block_tokens:d}")
    files = listing_df.select(col("path").alias("file"), length.alias("length")).filter(
        col("length") > 0
    )
    blocks = files.withColumn("block", explode(sequence(lit(0), last_block)))

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                start = block["block"] * block_tokens
                ends = _find_document_ends(
                    block["file"],
                    start,
                    block_tokens,
                    block["length"],
                    separator,
                    id_type,
                )
                yield batch.slice(row_idx, 1).append_column(
                    "ends", to_list_array(np.array([0, len(ends)]), ends)
                )

    block_ends = blocks.repartition(get_parallelism(spark), "file", "block").mapInArrow(
        scan_blocks, "file string, length bigint, block bigint, ends array<bigint>"
    )
    summary_cols = {"documents": size("ends"), "last_end": array_max("ends")}
    return _merge_blocks(
        materialize(block_ends.withColumns(summary_cols).filter(col("documents") > 0))
    )


def _find_document_ends(
    file: str, start: int, count: int, length: int, separator: int, id_type: str
) -> np.ndarray:
    """Return document end offsets within ``count`` tokens from ``start``. EOF ends an unterminated document."""
    item_size = np.dtype(id_type).itemsize
    count = min(count, length - start)
    filesystem, fs_path = resolve_filesystem(file)
    with filesystem.open_input_file(fs_path) as reader:
        ids = np.frombuffer(
            reader.read_at(count * item_size, start * item_size), id_type, count
        )
    ends = start + np.flatnonzero(ids == separator)
    return (
        np.append(ends, length)
        if start + count == length and ids[-1] != separator
        else ends
    )


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    chunked_df = blocks.withColumn("chunk", expr(f"block div {_BLOCKS_PER_CHUNK}"))
    scanned_df = exclusive_scan(
        chunked_df,
        "file",
        "chunk",
        ["block"],
        sums={"documents_before": "documents"},
        maxima={"end_before": "last_end"},
    )
    previous_ends = F.slice(
        array_prepend("ends", coalesce("end_before", lit(-1))), 1, col("documents")
    )
    spans = arrays_zip(previous_ends.alias("after"), col("ends").alias("end"))
    documents = scanned_df.select(
        "file", "length", "documents_before", posexplode(spans).alias("place", "span")
    )
    return documents.select(
        "file",
        (col("documents_before") + col("place")).alias("doc_no"),
        (col("span.after") + 1).alias("start"),
        (col("span.end") - col("span.after") - 1).alias("n_tokens"),
        (col("span.end") < col("length")).alias("terminated"),
    )
