"""Training corpus pipeline: quality and toxicity filtering, near-duplicate removal, decontamination and source mixing.

Each stage takes the session, the previous stage's output, and the input directory containing the labelled examples
and the benchmark. All stages but the last only filter rows and preserve extra columns. Null text is treated as empty,
a null id or source is handled like any other value, and empty input produces empty output. Duplicate rows are kept or
dropped together until deduplication reduces them to one.
"""

from pyspark.sql import DataFrame, SparkSession

from aislewise.llm import (
    decontamination,
    jobs,
    mixing,
    near_duplicates,
    quality,
    toxicity,
)
from aislewise.llm.corpus import read_corpus_table
from aislewise.session import create_scratch_folder, scratch_scope


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using the high-quality examples as the target distribution."""
    return quality.filter_resampled(docs, jobs.load_quality_examples(spark, sf_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic."""
    return toxicity.drop_flagged(
        docs, jobs.train_toxicity_chain(spark, sf_dir), ["toxic"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    index = decontamination.BenchmarkIndex(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, index)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights. Returns one row per ``position`` in the stream."""
    return mixing.mix_sources(
        docs, mixing.compute_temperature_weights(docs, jobs.MIXING_TEMPERATURE)
    )


STAGES = [
    ("quality", keep_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet to shared storage for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            stage_output = stage(spark, docs, sf_dir)
            (folder / name).write_rows(stage_output)
        if previous_folder:
            previous_folder.discard()
        docs = (folder / name).read_rows(stage_output.schema)
        previous_folder = folder
    return docs
