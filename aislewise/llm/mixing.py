"""Interleave sources into one training stream using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

The stream is a sequence of slots, each holding one block of documents from one source. Block j (zero-based) of a
source with weight w is released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned
to the released block with the earliest deadline. No block misses its deadline, and after any t slots each source's
block count differs from w * t by less than one.

With integer weights the schedule is periodic. One cycle is precomputed, and each document's slot is derived from its
rank within its source, which avoids a global sort.
"""

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from aislewise.errors import InvalidDataError
from aislewise.llm.scans import exclusive_scan
from aislewise.schemas import INT, LONG, TEXT, schema
from aislewise.session import get_parallelism

# Weights that would need a longer cycle than this are rounded to multiples of 1 / RESOLUTION.
RESOLUTION = 50_400
# The cycle is broadcast, so limit the source count to cap it at RESOLUTION + MAX_SOURCES slots.
MAX_SOURCES = 50_000
# A document's epochs are exploded in batches of this size so they can be spread across tasks.
EPOCHS_PER_RUN = 100

_ADDED_COLUMNS = ("weight", "epoch", "block", "release", "deadline", "slot", "position")
_SHARES_SCHEMA = schema(source_no=INT, name=TEXT, size=LONG, turns=LONG, wanted=LONG)
_SLOTS_SCHEMA = schema(source_no=INT, turn=LONG, slot_in_cycle=LONG)


def count_rows_by_source(docs: DataFrame) -> dict[str | None, int]:
    """Return the row count per ``source``, including null. Raise if there are more than ``MAX_SOURCES`` sources."""
    row_counts = dict(docs.groupBy("source").count().limit(MAX_SOURCES + 1).collect())
    if len(row_counts) > MAX_SOURCES:
        raise InvalidDataError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    return row_counts


def compute_temperature_weights(
    docs: DataFrame, temperature: float
) -> dict[str | None, float]:
    """Return sampling weights, from proportional to source size (temperature 1) to uniform (high temperature)."""
    return {
        source: size ** (1 / temperature)
        for source, size in count_rows_by_source(docs).items()
    }


def quantize_weights(weights: Sequence[float]) -> list[int]:
    """Reduce positive weights to the smallest integer ratio, rounding only if its sum would exceed ``RESOLUTION``."""
    total = sum(weights)
    shares = [weight / total for weight in weights]
    fractions = [Fraction(share).limit_denominator(RESOLUTION) for share in shares]
    is_exact = all(
        math.isclose(*pair, rel_tol=1e-12) for pair in zip(shares, fractions)
    )
    period = (
        min(math.lcm(*[fraction.denominator for fraction in fractions]), RESOLUTION)
        if is_exact
        else RESOLUTION
    )
    slot_counts = [max(1, round(share * period)) for share in shares]
    divisor = math.gcd(*slot_counts)
    return [count // divisor for count in slot_counts]


def schedule_cycle_slots(slot_counts: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one cycle, scheduled earliest deadline first with ties broken by source index."""
    period = sum(slot_counts)
    slots = [[] for _ in slot_counts]
    released_at = defaultdict(list, {0: range(len(slot_counts))})
    ready_queue = []
    for slot in range(period):
        for source in released_at.pop(slot, ()):
            deadline = -(-(len(slots[source]) + 1) * period // slot_counts[source])
            heapq.heappush(ready_queue, (deadline, source))
        _, source = heapq.heappop(ready_queue)
        slots[source].append(slot)
        released_at[
            max(slot + 1, len(slots[source]) * period // slot_counts[source])
        ].append(source)
    return slots


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    block_documents: int = 8,
    blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave sources into a stream of ``blocks`` blocks in proportion to ``weights``.

    ``blocks`` defaults to the shortest stream that includes every document. Each source is read in a seeded random
    order and restarts in a new ``epoch`` when exhausted, so a large source with a small weight produces a long stream.

    Each output row is one stream position: the document's columns, the exact ``weight`` of its source, ``epoch``, its
    ``block`` within the source, that block's ``release``, ``deadline`` and ``slot``, and a contiguous zero-based
    ``position``. Input columns with these names are replaced.

    Sources without a positive weight are excluded, and the weight of a source with no documents is redistributed among
    the others. Use the key None to weight a null source. Text is not inspected and duplicate rows are preserved.
    """
    if block_documents < 1 or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise InvalidDataError(
            "a block needs a document, and weights must be finite and not negative"
        )
    sizes = {
        source: size
        for source, size in count_rows_by_source(docs).items()
        if weights.get(source)
    }
    sources = sorted(sizes, key=lambda source: (source is None, source))
    schedule = schedule_cycle_slots(
        quantize_weights([weights[source] for source in sources])
    )
    period = max(1, sum(map(len, schedule)))
    if blocks is None:
        last_blocks = [(sizes[source] - 1) // block_documents for source in sources]
        ends = [
            last // len(slots) * period + slots[last % len(slots)] + 1
            for last, slots in zip(last_blocks, schedule)
        ]
        blocks = max(ends, default=0)
    full_cycles, remainder = divmod(blocks, period)
    target_counts = [
        (full_cycles * len(slots) + bisect_left(slots, remainder)) * block_documents
        for slots in schedule
    ]
    shares = [
        (i, name, sizes[name], len(schedule[i]), target_counts[i])
        for i, name in enumerate(sources)
    ]
    schedule_rows = [
        (i, turn, slot)
        for i, slots in enumerate(schedule)
        for turn, slot in enumerate(slots)
    ]
    max_epochs = max(
        (count / sizes[source] for source, count in zip(sources, target_counts)),
        default=0,
    )
    epochs_df = _explode_epochs(
        _rank_within_source(
            docs, _broadcast_lookup(docs, shares, _SHARES_SCHEMA), seed
        ),
        max_epochs,
    )

    offset = col("epoch") * col("size") + col("rank")
    slots_per_cycle = col("turns")
    block = _integer_divide(offset, lit(block_documents))
    slot = _integer_divide(block, slots_per_cycle) * period + col("slot_in_cycle")
    return (
        epochs_df.withColumn("turn", block % slots_per_cycle)
        .join(
            _broadcast_lookup(docs, schedule_rows, _SLOTS_SCHEMA), ["source_no", "turn"]
        )
        .select(
            "document.*",
            (slots_per_cycle / period).alias("weight"),
            "epoch",
            block.alias("block"),
            _integer_divide(block * period, slots_per_cycle).alias("release"),
            _integer_divide(
                (block + 1) * period + slots_per_cycle - 1, slots_per_cycle
            ).alias("deadline"),
            slot.alias("slot"),
            (slot * block_documents + offset % block_documents).alias("position"),
        )
    )


def _broadcast_lookup(
    docs: DataFrame, rows: list[tuple], lookup_schema: StructType
) -> DataFrame:
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(lookup_schema.names)}
    )
    return broadcast(docs.sparkSession.createDataFrame(table, lookup_schema))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _rank_within_source(docs: DataFrame, shares_df: DataFrame, seed: int) -> DataFrame:
    """Rank each source's documents by a seeded hash, using its leading bits to spread a source across all tasks."""
    sort_key = xxhash64(lit(seed), "doc_id").alias("draw")
    df = docs.drop(*_ADDED_COLUMNS).select(
        struct("*").alias("document"), "source", sort_key
    )
    df = df.join(shares_df, col("source").eqNullSafe(col("name"))).drop(
        "source", "name"
    )
    chunk = shiftright(
        "draw", 64 - (8 * get_parallelism(docs.sparkSession)).bit_length()
    )
    df = df.withColumns({"chunk": chunk, "one": lit(1)})
    return exclusive_scan(df, "source_no", "chunk", ["draw"], sums={"rank": "one"})


def _explode_epochs(ranked_df: DataFrame, max_epochs: float) -> DataFrame:
    """Emit one row per document and ``epoch``, cycling through each source until it has ``wanted`` rows."""
    first = col("first_epoch")
    last = _integer_divide(col("wanted") - 1 - col("rank"), col("size"))
    selected_df = ranked_df.filter(col("rank") < col("wanted"))
    runs_df = selected_df.withColumn(
        "first_epoch", explode(sequence(lit(0), last, lit(EPOCHS_PER_RUN)))
    )
    if max_epochs > EPOCHS_PER_RUN:
        runs_df = runs_df.repartition(
            get_parallelism(ranked_df.sparkSession), "draw", "rank", first
        )
    return runs_df.withColumn(
        "epoch", explode(sequence(first, least(first + EPOCHS_PER_RUN - 1, last)))
    )
