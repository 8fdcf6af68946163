import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from aislewise.llm import jobs
from aislewise.llm.corpus import read_corpus_table
from aislewise.llm.quality import (
    ImportanceModel,
    count_ngrams,
    gumbel_top_k,
    filter_resampled,
    resample,
)
from tests.llm.support import make_documents, edge_case_documents
from tests.support import data_dir, get_query_plan, collect_records, collect_sorted_rows


def test_resampling_separates_held_out_documents_by_quality(spark):
    examples_df = jobs.load_quality_examples(spark, data_dir("sf0.01"))
    resampled_df = resample(
        read_corpus_table(spark, data_dir("sf0.01"), "documents"),
        examples_df.filter("doc_id % 2 = 0"),
    )
    held_out_df = resampled_df.join(examples_df.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        collect_sorted_rows(
            held_out_df.groupBy("good").agg(avg(col("keep").cast("int")))
        )
    )
    assert retention_rates[True] >= 0.98 and retention_rates[False] <= 0.05


@pytest.mark.parametrize("size", [None, 40])
def test_filter_keeps_sampled_rows_without_shuffle(spark, as_if_huge, size):
    input_dir = data_dir("sf0.001")
    docs_df = read_corpus_table(spark, input_dir, "documents")
    examples_df = jobs.load_quality_examples(spark, input_dir)
    filtered_df = filter_resampled(docs_df, examples_df, size)
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        resample(docs_df, examples_df, size).filter("keep"), "doc_id"
    )
    assert (
        filtered_df.columns == docs_df.columns
        and 0 < filtered_df.count() < docs_df.count()
        and "Exchange" not in get_query_plan(filtered_df)
    )


def test_log_weight_is_sum_of_ngram_log_ratios(spark):
    docs_df = make_documents(spark, ["One, two two!! " * 30_000])
    model = ImportanceModel(
        np.random.default_rng(0).normal(size=len(counts := count_ngrams(docs_df)))
    )
    assert counts.sum() == 4 * 5 * 30_000
    assert docs_df.select(model.log_weight("text")).first()[0] == pytest.approx(
        counts @ model.log_ratios
    )


@pytest.mark.parametrize("k", [0, 1, 777, 20_000, 30_000])
def test_gumbel_top_k_selects_exactly_k_highest_keys(spark, k):
    weighted_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id = 0, -1e9, id % 3) AS log_weight"
    )
    flags = [
        keep
        for _, keep in sorted(
            gumbel_top_k(weighted_df, k).select("key", "keep").collect(), reverse=True
        )
    ]
    assert flags == [rank < k for rank in range(20_000)]


def test_small_sample_is_proportional_to_weights(spark):
    weighted_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 2 * 2) AS log_weight"
    )
    high_weight_fraction = (
        gumbel_top_k(weighted_df, 2000)
        .filter("keep")
        .agg(avg(col("doc_id") % 2))
        .first()[0]
    )
    assert high_weight_fraction == pytest.approx(0.75, abs=0.04)


def test_resampling_weights_edge_case_rows_and_keeps_all_without_examples(spark):
    docs_df = edge_case_documents(spark)
    examples_df = jobs.load_quality_examples(spark, data_dir("sf0.001"))
    records = collect_records(resample(docs_df, examples_df))
    assert len(records) == docs_df.count() and {
        row["log_weight"] for row in records if row["doc_id"] in (1, 2, 3)
    } == {0}
    assert set(
        collect_sorted_rows(
            resample(docs_df, examples_df.limit(0)), "log_weight", "keep"
        )
    ) == {(0, True)}
    assert resample(docs_df.limit(0), examples_df).isEmpty()
