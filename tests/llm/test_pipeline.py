import pytest

import corpus_pipeline
from aislewise.llm import jobs
from aislewise.llm.corpus import read_corpus_table
from aislewise.session import materialize
from tests.llm.support import edge_case_documents
from tests.support import data_dir, collect_records, collect_sorted_rows


def test_pipeline_filters_bad_documents_and_retains_most_clean_ones(spark):
    input_dir = data_dir("sf0.01")
    records = collect_records(corpus_pipeline.run(spark, input_dir))
    assert sorted(row["position"] for row in records) == list(range(len(records)))
    texts = {row["doc_id"]: row["text"] for row in records}
    assert texts.items() <= set(
        collect_sorted_rows(
            read_corpus_table(spark, input_dir, "documents"), "doc_id", "text"
        )
    )
    assert len(set(texts.values())) == len(texts)
    contaminated = collect_sorted_rows(
        jobs.benchmark_contamination(spark, input_dir).filter("contaminated"), "doc_id"
    )
    assert contaminated and not any(doc_id in texts for doc_id, in contaminated)

    def retention_rate(condition):
        ids = collect_sorted_rows(
            read_corpus_table(spark, input_dir, "labels").filter(condition), "doc_id"
        )
        return sum(doc_id in texts for doc_id, in ids) / len(ids)

    assert retention_rate("quality = 0") < 0.05 and retention_rate("toxic = 1") < 0.1
    assert retention_rate("quality = 1 AND toxic = 0") > 0.75


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    docs_df = edge_case_documents(spark)
    result_df = materialize(stage(spark, docs_df, data_dir("sf0.001")))
    assert not result_df.isEmpty()
    if name != "mixing":
        assert result_df.columns == docs_df.columns and set(
            collect_sorted_rows(result_df)
        ) <= set(collect_sorted_rows(docs_df))
    assert stage(spark, materialize(docs_df.limit(0)), data_dir("sf0.001")).isEmpty()
