import random
import re

import duckdb
import pytest

from aislewise.llm import jobs, jobs_sql
from aislewise.llm.decontamination import (
    BenchmarkIndex,
    compute_contamination,
    drop_contaminated,
)
from tests.llm.support import (
    make_documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    get_query_plan,
    collect_sorted_rows,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"
REPORT_SCHEMA = "doc_id long, n_words long, n_hit long, item_ids array<string>, contaminated boolean"


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(doc_id, text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1) if ngram_size else ():
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        doc_id,
        len(words),
        len(matched_positions),
        item_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def test_job_matches_reference_sql_without_python_udfs(spark):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir('sf0.01')}/{name}.parquet").create_view(name)
        expected = conn.sql(jobs_sql.BENCHMARK_CONTAMINATION).to_arrow_table()
    report = jobs.benchmark_contamination(spark, data_dir("sf0.01"))
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_query_plan(report)
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(report, expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
def test_finds_all_matches_at_any_length_and_position(
    spark, as_if_huge, broadcast_bytes
):
    rng = random.Random(7)
    items = [
        (length, random_text(rng, length))
        for length in (1, 2, 3, 4, 7, 8, 12, 13, 14, 40)
    ]
    items += [
        (50, "la " * 20),
        (51, "la di " * 9),
        (52, "Éa OK"),
        (53, "?!"),
        (54, None),
        (None, random_text(rng, 15)),
    ]
    items += [(55, items[9][1]), items[0]]
    texts = ["la " * 12, "LA, " * 30, "di la " * 20, "éa ok", "Éa_ok"]
    texts += [items[7][1] + " x" * padding for padding in (247, 248)]
    for _ in range(150):
        excerpt = (rng.choice(items)[1] or "").split()[rng.choice([0, 0, 1]) :][
            : rng.choice([12, 13, 14, 99])
        ]
        parts = [
            random_text(rng, rng.randrange(12)),
            *excerpt,
            random_text(rng, rng.randrange(3)),
        ]
        texts.append(rng.choice([" ", "\n-"]).join(parts))
    index = BenchmarkIndex(
        table(spark, items, BENCHMARK_SCHEMA), broadcast_bytes=broadcast_bytes
    )
    expected = [
        brute_force_contamination(doc_id, text, items)
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(compute_contamination(make_documents(spark, texts), index))
        == expected
    )


def test_edge_case_rows_are_scored_independently(spark):
    docs = edge_case_documents(spark)
    rows = edge_case_rows()
    items = [(1, rows[1]["text"]), (2, rows[7]["text"]), (3, rows[6]["text"][-200:])]
    index = BenchmarkIndex(table(spark, items, BENCHMARK_SCHEMA))
    expected = [
        brute_force_contamination(row.get("doc_id"), row.get("text"), items)
        for row in rows
    ]
    assert_same_rows(
        compute_contamination(docs, index), table(spark, expected, REPORT_SCHEMA)
    )
    clean_docs = drop_contaminated(docs, index)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(rows) - 3
    assert compute_contamination(docs.limit(0), index).isEmpty()
    assert drop_contaminated(
        docs, BenchmarkIndex(table(spark, [], BENCHMARK_SCHEMA))
    ).count() == len(rows)
