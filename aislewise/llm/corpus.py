"""Helpers for reading corpus tables and joining per-document filter results back to the source rows.

Documents are keyed by ``doc_id`` and the digest of their ``text``, so joins match the right row even when an id is
null or duplicated. Rows with the same id and text are treated as the same document.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    xxhash64,
)

from aislewise.session import repartition_if_small
from aislewise.sources.folders import Folder


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table with all its stored columns."""
    return spark.read.parquet(
        (Folder(spark, data_dir) / f"{table_name}.parquet")
        .require(f"table {table_name}")
        .path
    )


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _text_digest() -> Column:
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16).alias("digest")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, a 128-bit ``digest`` and ``text``, replacing null text with an empty string."""
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", _text_digest(), text_or_empty().alias("text")
    )


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on (``doc_id``, ``digest``), preserving all columns of ``docs``."""
    join_key = _unique_column_name(docs, "rejected")
    rejected_keys = rejected.select(struct("doc_id", "digest").alias(join_key))
    return docs.join(
        rejected_keys, struct("doc_id", _text_digest()) == col(join_key), "left_anti"
    )


def deduplicate_by_key(df: DataFrame, key: Column | str) -> DataFrame:
    """Keep one arbitrary row per ``key``. Duplicates within a partition are dropped before the shuffle."""
    row_number_col = _unique_column_name(df, "place")
    numbered = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered.filter(col(row_number_col) == 1).drop(row_number_col)


def select_unique_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per (``doc_id``, ``digest``) key in ``selected``, preserving all columns."""
    join_key = _unique_column_name(docs, "chosen")
    deduplicated = deduplicate_by_key(
        docs.withColumn(join_key, struct("doc_id", _text_digest())), join_key
    )
    return deduplicated.join(
        selected.select(struct("doc_id", "digest").alias(join_key)),
        join_key,
        "left_semi",
    ).drop(join_key)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by seeded hash, returning ``doc_id``, ``text`` and the label columns.

    The limit lets the labels be broadcast, which avoids shuffling the corpus. Conflicting labels resolve to the maximum.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    resolved_labels = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(*[F.max(name).alias(name) for name in label_cols])
    )
    sampled_labels = resolved_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
