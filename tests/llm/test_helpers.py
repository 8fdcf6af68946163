import random
import re
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm.components import connected_components
from aislewise.llm.corpus import sample_labelled_examples
from aislewise.llm.scans import exclusive_scan
from aislewise.llm.tokens import iter_chunks, tokenize
from tests.llm.support import reference_connected_components, make_documents
from tests.support import collect_sorted_rows, table

TOKEN_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[!-/:-@\[-`{-\x7f]+")


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é漢!.\n\0", max_size=40) | st.text()))
def test_tokenize_matches_regex_and_hashes_by_content(texts):
    tokens = tokenize(
        pa.array(["cut off", *texts], pa.string())[1:], lower=False, marks=True
    )
    token_bytes = [
        tokens.data[start:end].tobytes()
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    expected = [
        (text_index, token)
        for text_index, text in enumerate(texts)
        for token in TOKEN_PATTERN.findall(text.encode())
    ]
    assert list(zip(tokens.owners, token_bytes)) == expected
    assert (
        len(set(zip(token_bytes, tokens.hashes)))
        == len(set(token_bytes))
        == len(set(tokens.hashes))
    )


def test_chunking_does_not_split_texts():
    texts = ["a" * 900_000, None, "b", *["c" * 5000] * 200]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts))]
    assert len(chunks) > 3 and sum(chunks, []) == [text or "" for text in texts]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 200) if leaf != 150],
    ]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(50)]
    edges_df = table(
        spark, [*edges, *edges[:5], (999, 999), (None, 3)], "a long, b long"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        reference_connected_components(edges).items()
    )
    assert connected_components(edges_df.limit(0)).isEmpty()


def test_exclusive_scan_carries_sums_and_maxima_across_chunks(spark):
    values = [random.Random(position).randrange(50) for position in range(60)]
    rows = [
        (group, position // 7, position, value)
        for group in "ab"
        for position, value in enumerate(values)
    ]
    rows = table(spark, rows, "g string, chunk long, place long, value long")
    scanned = exclusive_scan(
        rows, "g", "chunk", ["place"], {"total": "value"}, {"most": "value"}
    )
    expected = list(
        zip(range(60), [0, *accumulate(values)], [None, *accumulate(values, max)])
    )
    assert (
        collect_sorted_rows(scanned.filter("g = 'b'"), "place", "total", "most")
        == expected
    )


def test_sampled_examples_respect_limit_and_have_one_label_each(spark):
    labels = table(
        spark,
        [(None, 1), *[(i % 10, i // 10) for i in range(20)]],
        "doc_id long, toxic int",
    )
    examples = sample_labelled_examples(
        make_documents(spark, ["x"] * 10), labels, max_examples=4
    )
    assert collect_sorted_rows(examples, "toxic") == [(1,)] * 4
