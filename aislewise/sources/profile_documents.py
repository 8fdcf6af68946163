"""Export customer profiles as JSON with string fields, for consumers without array or timestamp support."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col
from pyspark.sql.types import ArrayType

from aislewise.functions.text import split_list
from aislewise.functions.times import format_utc_timestamp
from aislewise.schemas import LONG, TEXT, schema
from aislewise.sources.folders import Folder
from aislewise.sources.versions import VersionStore

TEXT_FIELDS_SCHEMA = schema(
    user_id=LONG,
    first_seen_text=TEXT,
    last_seen_text=TEXT,
    departments_text=TEXT,
    top_products_text=TEXT,
)
DOCUMENT_SCHEMA = schema(TEXT_FIELDS_SCHEMA, top_products=ArrayType(TEXT))


def write_documents(profiles: DataFrame, folder: Folder) -> None:
    """Write one JSON line per customer.

    Top products are also written as an array, since commas in product names make the delimited string lossy.
    """
    documents = profiles.select(
        "user_id",
        format_utc_timestamp("first_seen").alias("first_seen_text"),
        format_utc_timestamp("last_seen").alias("last_seen_text"),
        array_join("departments", ",").alias("departments_text"),
        array_join("top_products", ",").alias("top_products_text"),
        "top_products",
    )
    with VersionStore(folder).next_version() as staging_dir:
        documents.write.mode("append").json(staging_dir.path)


def read_documents(folder: Folder) -> DataFrame:
    """Read the latest export and parse the top products string. ``lossless`` flags whether it matches the array."""
    documents = (
        folder.spark.read.schema(DOCUMENT_SCHEMA)
        .option("mode", "FAILFAST")
        .json(VersionStore(folder).current().path)
    )
    parsed = split_list(col("top_products_text"))
    return documents.select(
        *TEXT_FIELDS_SCHEMA.names,
        parsed.alias("reread_products"),
        (parsed == col("top_products")).alias("lossless")
    )
