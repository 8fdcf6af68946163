import random
from collections import defaultdict

import pytest

from aislewise.llm.fingerprints import fingerprint, estimate_similarity, extract_phrases
from tests.llm.support import make_documents, edge_case_documents, random_text
from tests.support import collect_sorted_rows, table


def collect_parses(spark, texts, lowest_level):
    parses = defaultdict(list)
    for doc_id, level, *phrase in collect_sorted_rows(
        extract_phrases(make_documents(spark, texts), lowest_level)
    ):
        parses[doc_id, level].append(phrase)
    return parses


def test_each_level_partitions_text_without_hash_collisions(spark):
    texts = [
        random_text(random.Random(1), 300),
        "a" * 500,
        "ab" * 300,
        "x",
        "\U0001f33f漢" * 9 + "z",
        "",
        None,
    ]
    parses = collect_parses(spark, texts, 1)
    strings_by_hash = defaultdict(set)
    assert {doc_id for doc_id, _ in parses} == set(range(5))
    for (doc_id, level), level_phrases in parses.items():
        substrings = [
            texts[doc_id][start : start + length] for start, length, _ in level_phrases
        ]
        assert "".join(substrings) == texts[doc_id]
        assert len(substrings) <= max(
            1, len(parses.get((doc_id, level - 1), texts[doc_id])) // 2
        )
        for substring, (*_, phrase_hash) in zip(substrings, level_phrases):
            strings_by_hash[phrase_hash].add(substring)
    assert all(len(strings) == 1 for strings in strings_by_hash.values())


def test_interior_phrases_are_shift_invariant(spark):
    rng = random.Random(2)
    passage = random_text(rng, 700)
    offsets = [0, 1, 2, 3, 17, 500]
    parses = collect_parses(
        spark,
        [
            random_text(rng, 200)[:offset] + passage + random_text(rng, offset)
            for offset in offsets
        ],
        1,
    )
    for level in (1, 2, 3, 4):
        interior_range = range(10 * 3**level, len(passage) - 10 * 3**level)
        interior_phrases = [
            [
                (start - offset, phrase_hash)
                for start, _, phrase_hash in parses[n, level]
                if start - offset in interior_range
            ]
            for n, offset in enumerate(offsets)
        ]
        assert len(interior_phrases[0]) > 20 and all(
            phrases == interior_phrases[0] for phrases in interior_phrases
        )


def test_similarity_approximates_jaccard_index_of_phrases(spark):
    rng = random.Random(3)
    base = random_text(rng, 600)
    unrelated = random_text(rng, 700)
    texts = [
        base,
        "shifted " + base,
        base[:3000] + unrelated[:1200],
        base[:1500] + unrelated[:2700],
        unrelated,
    ]
    hashes_by_doc = defaultdict(set)
    for (doc_id, _), level_phrases in collect_parses(spark, texts, 2).items():
        hashes_by_doc[doc_id] |= {phrase_hash for *_, phrase_hash in level_phrases}
    exact = [
        len(hashes_by_doc[0] & hashes_by_doc[n])
        / len(hashes_by_doc[0] | hashes_by_doc[n])
        for n in range(len(texts))
    ]
    pairs = table(
        spark,
        [(n, base, text) for n, text in enumerate(texts)],
        "n long, a string, b string",
    )
    estimated = [
        value
        for _, value in collect_sorted_rows(
            pairs.select("n", estimate_similarity(fingerprint("a"), fingerprint("b")))
        )
    ]
    assert estimated == pytest.approx(exact, abs=0.12)
    assert estimated[0] == 1 and estimated[1] > 0.9 and estimated[-1] < 0.15


def test_edge_case_fingerprints_are_independent_of_batch_size(spark, set_conf):
    docs = edge_case_documents(spark)
    batched_rows = collect_sorted_rows(
        docs.select("text", fingerprint("text").alias("print"))
    )
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    unbatched_df = docs.select("text", fingerprint("text").alias("print"))
    assert (
        collect_sorted_rows(unbatched_df) == batched_rows
        and dict(batched_rows)[None] == dict(batched_rows)[""]
    )
    assert len({value for _, value in batched_rows}) == len(
        {text or "" for text, _ in batched_rows}
    )
    assert set(
        collect_sorted_rows(unbatched_df.select(estimate_similarity("print", "print")))
    ) == {(1.0,)}
    assert extract_phrases(docs.limit(0)).isEmpty()
