"""Cluster near-duplicate documents using ProbMinHash, LSH banding, exact verification and connected components.

Candidate pairs are never enumerated, because a text may have millions of copies:

1. Deduplicate identical texts. Texts that share a signature band with another text are *candidates*.
2. Prune candidates whose unique shingles carry too much weight for them to reach the threshold. This empties the
   large buckets caused by frequently quoted passages.
3. Assign each bucket to the *neighbourhood* of a centre, a text that shares bands with many others. Each text is then
   shuffled about once rather than once per band.
4. Partition each neighbourhood into tiles of bounded size. Each tile is verified together with the centre and emits
   at most one edge per text.
5. In neighbourhoods with several tiles, texts linked to the centre need no comparison with each other. The remaining
   *outliers* are compared with every tile, unless they share too few shingles to match a text of their neighbours'
   size.

The resulting classes are the same as if every pair that shares a band had been verified. The cost is superlinear in
group size only for outliers that cannot be pruned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from aislewise.llm.components import connected_components
from aislewise.llm.corpus import (
    fingerprint_documents,
    deduplicate_by_key,
    select_unique_documents,
)
from aislewise.llm.probminhash import (
    PROFILE_SCHEMA,
    ROUNDING_TOLERANCE,
    SimilaritySettings,
)
from aislewise.llm.tokens import apply_text_kernel
from aislewise.session import materialize, materialize_steps, get_parallelism

TEXTS_PER_TILE = 1000
# Shingles per unit of tile capacity ("places"). Long texts use several units, which also bounds a tile's size in bytes.
_SHINGLES_PER_PLACE = 1000


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``digest``, ``class_id`` (the lowest id in its class) and ``keep``.

    Documents belong to the same class if they are transitively connected as near duplicates. ``keep`` flags one
    representative per class, chosen by lowest id (nulls last), then lowest digest. A text without words only matches
    identical texts, and null is treated as empty. Duplicate rows count as one document. ``tile_texts`` controls task
    size and does not affect the result.
    """

    def build_classes() -> DataFrame:
        texts = fingerprint_documents(docs)
        signature = apply_text_kernel(similarity.signatures, "binary", "text").alias(
            "signature"
        )
        signatures = materialize(texts.select("doc_id", "digest", signature))
        candidates = _find_candidates(signatures, similarity)
        profiles = _build_profiles(texts, candidates, similarity)
        node_stats = _prune_by_upper_bound(profiles, similarity)
        members = _build_neighbourhoods(candidates.join(node_stats, "node"))
        components = connected_components(
            _find_verified_edges(members, profiles, node_stats, similarity, tile_texts)
        )
        return _assign_classes(
            signatures.select("doc_id", "digest"), candidates.join(components, "node")
        )

    return materialize_steps(docs.sparkSession, build_classes)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row, with all its columns, per class found by :func:`near_duplicate_classes`."""
    return select_unique_documents(
        docs, near_duplicate_classes(docs, similarity).filter("keep")
    )


def _find_candidates(
    signatures: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return distinct texts that share a band, with a ``node`` id, the shared ``buckets`` and their total size."""
    starts = range(1, similarity.registers + 1, similarity.band_size)
    band_keys = [
        xxhash64(lit(start), substring("signature", start, similarity.band_size))
        for start in starts
    ]
    distinct_df = signatures.select("digest", "signature").dropna().distinct()
    bucketed_df = distinct_df.select(
        "digest", explode(array(*band_keys)).alias("bucket")
    )
    shared_buckets = materialize(
        bucketed_df.groupBy("bucket").count().filter(col("count") > 1)
    )
    by_text = bucketed_df.join(shared_buckets, "bucket").groupBy("digest")
    candidates = by_text.agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("popularity")
    )
    return materialize(candidates.withColumn("node", monotonically_increasing_id()))


def _build_profiles(
    texts: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    node_texts = deduplicate_by_key(texts.select("digest", "text"), "digest").join(
        candidates.select("digest", "node"), "digest"
    )
    profiles = node_texts.select(
        "node",
        apply_text_kernel(similarity.profiles, PROFILE_SCHEMA, "text").alias("profile"),
    )
    stat_cols = F.size("profile.shingles").alias("size"), array_min(
        "profile.weights"
    ).alias("lightest")
    return materialize(profiles.select("node", *stat_cols, "profile.*"))


def _prune_by_upper_bound(
    profiles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep texts that can reach the threshold, with ``sharable`` counting the shingles that also occur in other texts.

    The similarity of two texts is bounded above by the total weight of the shared shingles in either text.
    """
    shingles = profiles.select("node", inline(arrays_zip("shingles", "weights")))
    doc_frequencies = shingles.groupBy("shingles").agg(
        count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("weights").alias("weight"),
    )
    by_node = doc_frequencies.filter(col("holders") == 1).groupBy("node")
    texts = profiles.join(
        by_node.agg(F.sum("weight").alias("weight"), count("*").alias("own")),
        "node",
        "left",
    )
    eligible_df = texts.filter(
        zeroifnull("weight") <= 1 - similarity.threshold + ROUNDING_TOLERANCE
    )
    capacity_units = ceil(col("size") / _SHINGLES_PER_PLACE).alias("places")
    shared_count = (col("size") - zeroifnull("own")).alias("sharable")
    return materialize(
        eligible_df.select("node", "size", "lightest", capacity_units, shared_count)
    )


def _build_neighbourhoods(candidates: DataFrame) -> DataFrame:
    """Return ``centre``, ``node`` and ``places`` rows such that all texts in a bucket share at least one centre.

    A bucket's hub is its text with the highest ``popularity`` (total size of its shared buckets). The bucket's centre
    is the highest-ranked hub among that text's own buckets.
    """
    rank_key = struct("popularity", "node").alias("standing")
    bucketed_df = candidates.select(
        "node", "places", rank_key, explode("buckets").alias("bucket")
    )
    hubs = bucketed_df.groupBy("bucket").agg(
        F.max("standing").alias("hub"), count("*").alias("texts")
    )
    by_text = bucketed_df.join(
        materialize(hubs.filter(col("texts") > 1)), "bucket"
    ).groupBy("node", "places")
    node_hubs = materialize(
        by_text.agg(
            collect_set("hub.node").alias("hubs"), F.max("hub")["node"].alias("centre")
        )
    )
    centres = node_hubs.select(col("node").alias("hub"), "centre")
    members = node_hubs.select("node", "places", explode("hubs").alias("hub")).join(
        centres, "hub"
    )
    return materialize(
        members.filter(col("node") != col("centre"))
        .select("centre", "node", "places")
        .distinct()
    )


def _tile_id(num_tiles: Column) -> Column:
    return pmod(xxhash64("node"), num_tiles)


def _find_verified_edges(
    members: DataFrame,
    profiles: DataFrame,
    node_stats: DataFrame,
    similarity: SimilaritySettings,
    tile_texts: int,
) -> DataFrame:
    """Return edges that produce the same connected components as verifying every candidate pair."""

    def verify_cells(assignments: DataFrame) -> DataFrame:
        joined_df = assignments.join(
            node_stats.select("node", "sharable"), "node"
        ).join(profiles, "node")
        # Repartition explicitly: near duplicates compress so well that sizing by bytes would give too few tasks.
        cells = joined_df.repartition(
            get_parallelism(assignments.sparkSession), "centre", "cell"
        ).groupBy("centre", "cell")
        cell_edges = cells.applyInArrow(
            _make_cell_linker(similarity), "centre bigint, node bigint, label bigint"
        )
        return materialize(cell_edges)

    tile_counts = materialize(
        members.groupBy("centre").agg(ceil(F.sum("places") / tile_texts).alias("tiles"))
    )
    tiled_df = members.join(tile_counts, "centre").select(
        "centre", _tile_id(col("tiles")).alias("cell"), "node"
    )
    centres = tile_counts.select(
        "centre", explode(sequence(lit(0), col("tiles") - 1)), "centre"
    )
    edges = verify_cells(tiled_df.union(centres).withColumn("label", col("node")))
    multi_tile_centres = tile_counts.filter(col("tiles") > 1)
    if not multi_tile_centres.isEmpty():
        eligible_df = _prune_members(
            members.join(multi_tile_centres, "centre", "left_semi"),
            node_stats,
            similarity,
        )
        labelled_df = eligible_df.join(edges, ["centre", "node"], "left").withColumn(
            "label", coalesce("label", "node")
        )
        edges = edges.union(
            verify_cells(
                _assign_cells_with_outliers(materialize(labelled_df), tile_texts)
            )
        )
    return edges.select("node", "label")


def _prune_members(
    members: DataFrame, node_stats: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep members whose shared shingles could reach the threshold against a best-case neighbour."""
    joined_df = members.join(node_stats.drop("places"), "node")
    size = col("size")
    min_weight = col("lightest")
    maxima = joined_df.groupBy("centre").agg(
        F.max(1 - size * min_weight).alias("surplus"), F.max(min_weight).alias("each")
    )
    bound = 1 - (size - col("sharable")) * min_weight
    neighbour_bound = least(col("surplus") + col("sharable") * col("each"), lit(1.0))
    return (
        joined_df.join(materialize(maxima), "centre")
        .filter(similarity.allows(bound, neighbour_bound))
        .select(*members.columns)
    )


def _assign_cells_with_outliers(members: DataFrame, tile_texts: int) -> DataFrame:
    """Tile outliers and linked texts separately, then pair each outlier tile with every other tile to form cells."""
    is_outlier = col("label") != col("centre")
    tile_counts = members.groupBy("centre").agg(
        ceil(F.sum(when(is_outlier, col("places"))) / tile_texts).alias("stray_tiles"),
        ceil(
            (1 + F.sum(when(is_outlier, 0).otherwise(col("places")))) / tile_texts
        ).alias("linked_tiles"),
    )
    outlier_tiles = col("stray_tiles")
    linked_tiles = col("linked_tiles")
    tile = when(is_outlier, _tile_id(outlier_tiles)).otherwise(
        outlier_tiles + _tile_id(linked_tiles)
    )
    paired_tiles = sequence(
        lit(0), outlier_tiles + when(is_outlier, linked_tiles).otherwise(0) - 1
    )
    assignments = members.join(materialize(tile_counts.dropna()), "centre").withColumn(
        "tile", tile
    )
    assignments = assignments.withColumn("partner", explode(paired_tiles)).filter(
        col("partner") != col("tile")
    )
    return assignments.select(
        "centre", sort_array(array("tile", "partner")).alias("cell"), "node", "label"
    )


def _make_cell_linker(similarity: SimilaritySettings):
    def link_cell(cell: pa.Table) -> pa.Table:
        """Label a cell's connected components, the centre's first, and return rows whose label is another node.

        Texts with the same input label are already connected. Each text is compared only with unvisited texts.
        """
        nodes = cell["node"].to_numpy()
        input_labels = cell["label"].to_numpy()
        signatures = np.frombuffer(
            b"".join(cell["signature"].to_pylist()), np.uint8
        ).reshape(len(nodes), -1)
        texts = list(
            zip(
                *(
                    [row.values.to_numpy() for row in cell[name]]
                    for name in ("shingles", "weights")
                )
            )
        )
        sizes, shared_counts, min_weights = (
            cell[name].to_numpy() for name in ("size", "sharable", "lightest")
        )
        labels = input_labels.copy()
        unvisited = np.ones(len(nodes), bool)

        def get_candidates(text_idx: int) -> np.ndarray:
            candidates = np.flatnonzero(unvisited)
            max_overlap = np.minimum(shared_counts[text_idx], shared_counts[candidates])
            weight_bounds = [
                1 - (sizes[side] - max_overlap) * min_weights[side]
                for side in (text_idx, candidates)
            ]
            candidates = candidates[similarity.allows(*weight_bounds)]
            return candidates[
                similarity.worth_verifying(signatures[text_idx], signatures[candidates])
            ]

        def visit_group(text_idx: int, label: int) -> list[int]:
            group = np.flatnonzero(unvisited & (input_labels == input_labels[text_idx]))
            labels[group], unvisited[group] = label, False
            return group.tolist()

        for root_idx in np.argsort(
            input_labels != cell["centre"][0].as_py(), kind="stable"
        ):
            frontier = visit_group(root_idx, input_labels[root_idx])
            while frontier and unvisited.any():
                text_idx = frontier.pop()
                for other_idx in get_candidates(text_idx):
                    if unvisited[other_idx] and similarity.reaches_threshold(
                        texts[text_idx], texts[other_idx]
                    ):
                        frontier += visit_group(other_idx, input_labels[root_idx])
        return pa.table(
            {"centre": cell["centre"], "node": nodes, "label": labels}
        ).filter(labels != nodes)

    return link_cell


def _assign_classes(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Assign ``class_id`` and ``keep`` from the first document per component, or per digest if it has no component."""
    min_ids = documents.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest").alias(
        "first"
    )
    texts = materialize(
        min_ids.join(components, "digest", "left").select(
            "digest", "component", sort_key
        )
    )
    representatives = materialize(
        texts.dropna().groupBy("component").agg(F.min("first").alias("first"))
    )
    singletons = texts.filter(isnull("component"))
    class_lookup = (
        texts.drop("first").join(representatives, "component").unionByName(singletons)
    )
    keep = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("digest") == col("first.digest")
    )
    classified_df = documents.distinct().join(class_lookup, "digest")
    return classified_df.select(
        "doc_id", "digest", col("first.doc_id").alias("class_id"), keep.alias("keep")
    )
