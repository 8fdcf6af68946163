"""Ready-to-run corpus jobs. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from aislewise.llm import (
    decontamination,
    html_text,
    masked_lm,
    mixing,
    near_duplicates,
    quality,
    toxicity,
)
from aislewise.llm.corpus import sample_labelled_examples, read_corpus_table

MAX_QUALITY_EXAMPLES = 20_000
# The labels cover two categories of unwanted text. Spam is classified first because it affects how toxic text looks.
TOXICITY_CATEGORIES = ("spam", "toxic")
MIXING_TEMPERATURE = 2.0


def load_quality_examples(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_QUALITY_EXAMPLES
) -> DataFrame:
    """Load at most ``max_examples`` documents with a boolean ``good`` label."""
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", (col("quality") == 1).alias("good"))
        .dropna()
    )
    return sample_labelled_examples(
        read_corpus_table(spark, data_dir, "documents"), labels, max_examples
    )


def train_toxicity_chain(
    spark: SparkSession,
    data_dir: str,
    settings: toxicity.ChainSettings = toxicity.ChainSettings(),
) -> toxicity.ClassifierChain:
    """Train a classifier chain for ``TOXICITY_CATEGORIES`` on at most ``settings.max_examples`` labelled documents."""
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", (1 - col("quality")).alias("spam"), "toxic"
    )
    examples = sample_labelled_examples(
        read_corpus_table(spark, data_dir, "documents"), labels, settings.max_examples
    )
    return toxicity.fit_chain(examples, TOXICITY_CATEGORIES, settings)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicates.near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("digest")


def source_mixture(
    spark: SparkSession, data_dir: str, temperature: float = MIXING_TEMPERATURE
) -> DataFrame:
    """Order documents for training with temperature sampling, downweighting large sources and upweighting small ones."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(
        docs, mixing.compute_temperature_weights(docs, temperature)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, including the count and a digest of the matched items."""
    index = decontamination.BenchmarkIndex(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.compute_contamination(
        read_corpus_table(spark, data_dir, "documents"), index
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    return html_text.extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def quality_selection(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_QUALITY_EXAMPLES
) -> DataFrame:
    """Compute importance weights targeting the high-quality examples, and flag the documents kept by resampling."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.resample(
        docs, load_quality_examples(spark, data_dir, max_examples)
    ).drop("digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's spam and toxicity probabilities with the classifier chain, and flag toxic documents."""
    scores = toxicity.classify(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_chain(spark, data_dir),
    )
    return scores.select("doc_id", "toxic", "toxic_probability", "spam_probability")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return masked_lm.score_documents(docs, masked_lm.train_masked_model(docs))
