"""Streaming source for order files in the landing folder."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from aislewise.operators.joins import lookup_join
from aislewise.schemas import FILE_LINE_SCHEMA
from aislewise.sources.folders import Folder


def stream_landed_lines(folder: Folder, max_files: int | None = None) -> DataFrame:
    """Stream lines from incoming ``.csv`` and ``.json`` files. Pass each micro-batch to :func:`with_line_numbers`."""
    reader = folder.spark.readStream.options(
        recursiveFileLookup=True, pathGlobFilter="*.{csv,json}", lineSep="\n"
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(folder.require("landing folder").path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("line_text"),
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add each line's 1-based line number within its file.

    Large files are split into blocks that are read by separate tasks. A line's number is its position in its block
    plus the line count of all preceding blocks, so no task has to read a whole file.
    """
    block_keys = ["file_name", "block_start"]
    indexed_df = lines_df.withColumn("read_id", monotonically_increasing_id())
    block_stats = indexed_df.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("read_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = block_stats.select(
        *block_keys, (last_line_no - col("last_id")).alias("shift")
    )
    numbered_df = lookup_join(indexed_df, offsets, block_keys).withColumn(
        "line_no", col("read_id") + col("shift")
    )
    return numbered_df.select(*FILE_LINE_SCHEMA.names)
