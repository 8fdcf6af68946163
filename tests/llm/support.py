"""Small test corpora. All text, including the low-quality and toxic examples, is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = [
    "ba",
    "ko",
    "ri",
    "mu",
    "té",
    "son",
    "lin",
    "da",
    "ve",
    "gor",
    "pi",
    "nu",
    "sha",
]
WORDS = [
    first + second + third
    for first in SYLLABLES
    for second in SYLLABLES
    for third in ["", *SYLLABLES]
]
# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMN_NAMES = [
    "digest",
    "key",
    "keep",
    "place",
    "chosen",
    "rejected",
    "node",
    "rank",
    "size",
    "name",
    "Slot",
    "a.b",
]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words))


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def edge_case_rows() -> list[dict]:
    """Return rows covering nulls in every column, duplicate rows and ids, and empty, very long and wordless texts."""
    rng = random.Random(9)
    duplicate_row = {"doc_id": 5, "text": random_text(rng, 40), "source": "b"}
    return [
        {},
        {"text": random_text(rng, 30), "source": "a"},
        {"text": random_text(rng, 30)},
        {"doc_id": 1, "source": "a"},
        {"doc_id": 2, "text": "", "source": ""},
        {"doc_id": 3, "text": " \n\t\0 ", "source": "a"},
        {"doc_id": 4, "text": random_text(rng, 60_000), "source": "a"},
        duplicate_row,
        duplicate_row,
        {"doc_id": 5, "text": random_text(rng, 40), "source": "b"},
        {"doc_id": -(2**63), "text": "\U0001f33f 漢字", "source": "b"},
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return :func:`edge_case_rows` as a DataFrame with extra columns to test name collisions."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    return table(
        spark,
        [
            row | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "mine")
            for row in edge_case_rows()
        ],
        f"{DOCUMENT_SCHEMA}, {extra_schema}",
    )


def reference_connected_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
