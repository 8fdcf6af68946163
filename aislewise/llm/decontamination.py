"""Detect benchmark passages in training documents by winnowing (Schleimer et al., 2003), using only Spark SQL.

The minimum hash in each run of consecutive word k-grams is kept as a fingerprint. A sufficiently long span contains
a complete run, so it yields the same fingerprint wherever it occurs. Joining on fingerprints therefore finds every
occurrence using a fifth of the k-grams. Each match is then expanded to the candidate benchmark windows around it
and verified word for word, so hash collisions do not affect the result.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from aislewise.llm.corpus import (
    ascii_lower,
    fingerprint_documents,
    text_or_empty,
    exclude_documents,
)
from aislewise.session import materialize

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many words overlaps the benchmark.
WORDS_PER_HIT = 20
# Benchmark index tables are broadcast up to this measured size. Larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 64 << 20

# Words are sequences of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A fingerprint packs the k-gram's position into the low bits of its hash, so ties resolve to the leftmost k-gram.
_POSITION_MASK = (1 << 30) - 1
_BYTES_PER_ENTRY = 48


class _Winnower(NamedTuple):
    """Winnowing scheme that detects every shared sequence of ``span`` words."""

    span: int

    @property
    def gram_words(self) -> int:
        return min(self.span, 5, self.span // 2 + 1)

    @property
    def run_length(self) -> int:
        return self.span - self.gram_words + 1

    def lowest(self, offset: int = 0) -> Column:
        """Return the minimum k-gram hash in the run ``offset`` words ahead, using :func:`_explode_positions` columns."""
        hash_cols = [
            col(f"gram_{self.gram_words}_at_{offset + i}")
            for i in range(self.run_length)
        ]
        return least(*hash_cols) if len(hash_cols) > 1 else hash_cols[0]

    def fingerprint(self) -> Column:
        """Return the current span's minimum k-gram hash; null if the span is incomplete or the previous span selected it."""
        is_new = (col("first") == 0) | (self.lowest() != self.lowest(-1))
        return when((col("first") + self.span <= size("words")) & is_new, self.lowest())


def _with_ngram_hashes(rows: DataFrame, length: int) -> DataFrame:
    """Add hashes for all n-grams of size ``length`` in ``words``, each combining the hashes of its two halves."""
    if f"grams_{length}" in rows.columns:
        return rows
    if length == 1:
        return rows.withColumn(
            "grams_1", transform("words", lambda word: xxhash64(word))
        )
    prefix_len = length - length // 2
    suffix_len = length // 2
    suffix_hashes = F.slice(f"grams_{suffix_len}", prefix_len + 1, size("words"))
    ngram_hashes = zip_with(
        f"grams_{prefix_len}",
        suffix_hashes,
        lambda left, right: left.bitwiseXOR(shiftleft(right, prefix_len)),
    )
    return _with_ngram_hashes(
        _with_ngram_hashes(rows, prefix_len), suffix_len
    ).withColumn(f"grams_{length}", ngram_hashes)


def _explode_positions(rows: DataFrame, winnowers: Sequence[_Winnower]) -> DataFrame:
    """Explode ``words`` into one row per position (``first``), with a column per nearby k-gram the winnowers need.

    Scalar columns let the sliding minimum use codegen, which is many times faster than a higher-order array function.
    """
    rows = reduce(
        _with_ngram_hashes, [winnower.gram_words for winnower in winnowers], rows
    )
    # With an inner explode, Spark would add a non-empty filter that recomputes the whole array.
    exploded = rows.select("*", posexplode_outer("grams_1").alias("first", "word_hash"))
    hash_cols = {}
    for winnower in winnowers:
        for offset in range(-1, winnower.run_length):
            position = col("first") + offset
            ngram_hash = zeroifnull(get(f"grams_{winnower.gram_words}", position))
            hash_cols[f"gram_{winnower.gram_words}_at_{offset}"] = (
                ngram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)
            )
    return exploded.withColumns(hash_cols)


def _extract_words() -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0
    ).alias("words")


class BenchmarkIndex:
    """Fingerprint index over the word windows of a ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, with ASCII letters lowercased. A shorter item forms a
    single window and is matched using a smaller winnowing span. An item with no words has no windows.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self._window_words = window_words
        windows = materialize(self._fingerprinted_windows(benchmark))
        spans, fingerprint_bytes, window_bytes = windows.agg(
            collect_set("span"),
            count("*") * _BYTES_PER_ENTRY,
            zeroifnull(
                F.sum(
                    octet_length(concat_ws("", "window", "item_id")) + _BYTES_PER_ENTRY
                )
            ),
        ).first()
        self._sieves = [_Winnower(span) for span in sorted(spans or [window_words])]

        def broadcast_or_materialize(rows: DataFrame, size_bytes: int) -> DataFrame:
            # Spark splits a skewed key in a shuffle join only if both sides come directly from a shuffle.
            return (
                broadcast(rows) if size_bytes <= broadcast_bytes else materialize(rows)
            )

        window_shapes = collect_set(struct("offset", "length")).alias("shapes")
        self._fingerprints = broadcast_or_materialize(
            windows.groupBy("hash").agg(window_shapes), fingerprint_bytes
        )
        self._windows = broadcast_or_materialize(
            windows.select("window").distinct(), window_bytes
        )
        self.items = broadcast_or_materialize(
            windows.select("window", "item_id").distinct(), window_bytes
        )

    def _fingerprinted_windows(self, benchmark: DataFrame) -> DataFrame:
        words = col("words")
        start = col("first")
        length = col("length")
        items = benchmark.select(col("item_id").cast("string"), _extract_words())
        items = items.withColumn("length", least(size(words), lit(self._window_words)))
        shorter_spans = [
            1 << power
            for power in reversed(range((self._window_words - 1).bit_length()))
        ]
        winnowers = [_Winnower(span) for span in (self._window_words, *shorter_spans)]
        windows = _explode_positions(items, winnowers).filter(
            start + length <= size(words)
        )
        candidate_fingerprints = [
            when(
                length >= winnower.span,
                struct(
                    lit(winnower.span).alias("span"), winnower.lowest().alias("gram")
                ),
            )
            for winnower in winnowers
        ]
        return windows.withColumn("chosen", coalesce(*candidate_fingerprints)).select(
            "item_id",
            "length",
            "chosen.span",
            array_join(F.slice(words, start + 1, length), " ").alias("window"),
            col("chosen.gram").bitwiseAND(~_POSITION_MASK).alias("hash"),
            (col("chosen.gram").bitwiseAND(_POSITION_MASK) - start)
            .cast("int")
            .alias("offset"),
        )

    def occurrences(self, docs: DataFrame) -> DataFrame:
        """Return each ``window`` match with ``doc_id``, ``digest``, ``n_words``, ``start`` (0-based) and ``length``."""
        tokenized = fingerprint_documents(docs).select(
            "doc_id", "digest", _extract_words()
        )
        fingerprint_array = array(
            *[winnower.fingerprint() for winnower in self._sieves]
        )
        winnowed = _explode_positions(tokenized, self._sieves).select(
            *tokenized.columns, explode(fingerprint_array).alias("gram")
        )

        position = col("gram").bitwiseAND(_POSITION_MASK).cast("int")
        max_offset = max(winnower.run_length for winnower in self._sieves) - 1
        context_start = greatest(position - max_offset, lit(0))
        fingerprints = winnowed.select(
            "doc_id",
            "digest",
            size("words").cast("bigint").alias("n_words"),
            col("gram").bitwiseAND(~_POSITION_MASK).alias("hash"),
            position.alias("place"),
            context_start.alias("context_start"),
            F.slice("words", context_start + 1, max_offset + self._window_words).alias(
                "context"
            ),
        )
        hash_matches = fingerprints.join(self._fingerprints, "hash").select(
            "*", inline("shapes")
        )
        start = col("place") - col("offset")
        length = col("length")
        in_bounds = (start >= 0) & (start + length <= col("n_words"))
        window = when(
            in_bounds,
            array_join(
                F.slice("context", start - col("context_start") + 1, length), " "
            ),
        )
        candidates = hash_matches.select(
            "doc_id",
            "digest",
            "n_words",
            start.alias("start"),
            length,
            window.alias("window"),
        )
        return candidates.join(self._windows, "window", "left_semi").select(
            *candidates.columns
        )


def _find_matching_documents(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    matched_positions = sequence("start", col("start") + col("length") - 1)
    n_hit = size(array_distinct(flatten(collect_set(matched_positions)))).cast("bigint")
    by_document = index.occurrences(docs).groupBy("doc_id", "digest", "n_words")
    return by_document.agg(n_hit.alias("n_hit"), collect_set("window").alias("windows"))


def _is_contaminated(words_per_hit: int) -> Column:
    return (col("n_hit") > 0) & (words_per_hit * col("n_hit") >= col("n_words"))


def compute_contamination(
    docs: DataFrame, index: BenchmarkIndex, words_per_hit: int = WORDS_PER_HIT
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row of ``docs``.

    ``n_hit`` counts the words covered by any matching window. ``item_ids`` lists the matching benchmark items as
    sorted strings; an item with a null id counts toward ``n_hit`` but is not listed. Null text has zero words.
    Duplicate rows are all returned, with identical metrics.
    """
    join_key = struct("doc_id", "digest").alias("key")
    by_window = _find_matching_documents(docs, index).select(
        join_key, "n_hit", explode("windows").alias("window")
    )
    by_document = by_window.join(index.items, "window").groupBy("key")
    match_stats = by_document.agg(
        F.max("n_hit").alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    n_words = regexp_count("text", lit(_WORD_PATTERN)).cast("bigint").alias("n_words")
    report = (
        fingerprint_documents(docs)
        .select(join_key, n_words)
        .join(match_stats, "key", "left")
    )
    return report.select(
        "key.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    ).withColumn("contaminated", _is_contaminated(words_per_hit))


def drop_contaminated(
    docs: DataFrame, index: BenchmarkIndex, words_per_hit: int = WORDS_PER_HIT
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`compute_contamination` flags as contaminated, preserving all columns."""
    contaminated = _find_matching_documents(docs, index).filter(
        _is_contaminated(words_per_hit)
    )
    return exclude_documents(docs, materialize(contaminated.select("doc_id", "digest")))
