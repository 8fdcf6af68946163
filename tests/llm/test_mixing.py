from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from aislewise.errors import InvalidDataError
from aislewise.llm.mixing import (
    schedule_cycle_slots,
    mix_sources,
    compute_temperature_weights,
    quantize_weights,
)
from tests.llm.support import DOCUMENT_SCHEMA, edge_case_documents
from tests.support import assert_same_rows, collect_records, collect_sorted_rows, table


def assert_fair(schedule, weights):
    slot_counts = Counter()
    for elapsed_slots, source in enumerate(schedule, 1):
        slot_counts[source] += 1
        for name, weight in weights.items():
            assert (
                abs(
                    slot_counts[name]
                    - Fraction(weight * elapsed_slots, sum(weights.values()))
                )
                < 1
            )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=9))
def test_each_source_stays_within_one_block_of_target_share(weights):
    slots = schedule_cycle_slots(weights)
    schedule = sorted(
        (slot, source)
        for source, source_slots in enumerate(slots)
        for slot in source_slots
    )
    assert [slot for slot, _ in schedule] == list(range(sum(weights))) and list(
        map(len, slots)
    ) == weights
    assert_fair([source for _, source in schedule], dict(enumerate(weights)))


def test_quantization_preserves_simple_ratios_and_gives_tiny_weights_one_slot():
    assert quantize_weights([0.5, 0.3, 0.2]) == [5, 3, 2] and quantize_weights(
        [26, 22]
    ) == [13, 11]
    assert quantize_weights([0.1237, 0.8763]) == [1237, 8763] and quantize_weights(
        [1 / 11, 10 / 11]
    ) == [1, 10]
    assert quantize_weights([13e9, 4e9]) == [13, 4]
    assert quantize_weights([1.0, 1e-9])[1] == 1


@pytest.fixture
def docs(spark):
    sources = ["web"] * 200 + ["books"] * 40 + [None] * 5 + ["spam"] * 9
    return table(
        spark,
        [{"doc_id": n, "source": source} for n, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )


def test_stream_is_fair_contiguous_and_repeats_only_exhausted_sources(docs, set_conf):
    weights = {"web": 7, "books": 3, None: 1}
    mixed = mix_sources(docs, weights | {"absent": 5}, block_documents=3, blocks=60)
    stream = sorted(collect_records(mixed), key=lambda row: row["position"])
    assert [(row["position"], row["slot"]) for row in stream] == [
        (position, position // 3) for position in range(180)
    ]
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in stream)
    assert_fair([row["source"] for row in stream[::3]], weights)
    for source, num_docs in (("web", 200), ("books", 40), (None, 5)):
        doc_epochs = [
            (row["doc_id"], row["epoch"]) for row in stream if row["source"] == source
        ]
        assert len(set(doc_epochs)) == len(doc_epochs) and [
            epoch for _, epoch in doc_epochs
        ] == [n // num_docs for n in range(len(doc_epochs))]

    expected = mixed.toArrow()
    set_conf("spark.sql.shuffle.partitions", "19")
    assert_same_rows(
        mix_sources(docs.repartition(3), weights, block_documents=3, blocks=60),
        expected,
    )


@pytest.mark.parametrize("temperature", [1, 2])
def test_stream_ends_at_block_where_all_sources_complete_first_epoch(
    spark, temperature
):
    sources = ["large"] * 190 + [f"small{i}" for i in range(19)] * 20
    docs = table(
        spark,
        [{"doc_id": n, "source": source} for n, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )
    stream = collect_sorted_rows(
        mix_sources(docs, compute_temperature_weights(docs, temperature)),
        "position",
        "doc_id",
        "epoch",
    )
    assert sorted(doc_id for _, doc_id, epoch in stream if epoch == 0) == list(
        range(len(sources))
    )
    assert [position for position, _, _ in stream] == list(range(len(stream)))
    assert any(epoch == 0 for _, _, epoch in stream[-8:])


def test_upsampling_small_source_is_distributed_across_partitions(docs):
    stream = mix_sources(docs, {None: 1}, blocks=2000).withColumn(
        "task", spark_partition_id()
    )
    positions, partition_ids = zip(*collect_sorted_rows(stream, "position", "task"))
    assert (
        positions == tuple(range(16_000))
        and max(Counter(partition_ids).values()) < 6000
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = edge_case_documents(spark)
    stream = collect_records(
        mix_sources(docs, compute_temperature_weights(docs, 1), block_documents=1)
    )
    assert Counter(row["text"] for row in stream) == Counter(
        row["text"] for row in collect_records(docs)
    )
    assert {(row["rank"], row["a.b"], "Slot" in row) for row in stream} == {
        ("mine", "mine", False)
    }
    assert (
        mix_sources(docs.limit(0), {"a": 1}).isEmpty()
        and mix_sources(docs, {}).isEmpty()
    )
    with pytest.raises(InvalidDataError):
        mix_sources(docs, {"a": -1})
