"""Near-duplicate detection using LSH banding over SetSketch registers.

Documents with identical registers in a band share a bucket. Each bucket's *pivot* is its most
representative member, the one with the most collisions across all bands. The other members of a
pivot's buckets form its *candidate group* (the `crowd` column). Groups are never truncated or
expanded into all pairs:

1. Compare each member with its pivot, first by the joint likelihood of their sketches and then on
   their full shingle sets. This resolves groups of duplicates.
2. In groups that still span multiple components, count the shingles each document shares with any
   other component, and prune documents with too few to match. This resolves groups that only have
   a passage in common.
3. Split the rest of each group into bounded-size tiles and compute a spanning forest per tile.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from hayari.llm.batches import as_bytes, iter_document_chunks, sizes_to_offsets
from hayari.llm.corpus import select_texts, deduplicate_by_doc_id
from hayari.llm.set_sketch import SetSketch
from hayari.llm.shingles import distinct, shingle_hashes, shingles, hash_words
from hayari.operators.graphs import connected_components
from hayari.session import get_partition_count
from hayari.workspace import materialize_lookup_table, materialize

# Approximate document and shingle limits for each side of a tile, whichever is reached first.
TILE_DOCUMENTS, TILE_SHINGLES = 128, 2**20

# Graph node fields, ordered so that the most representative document sorts first.
NODE_COLUMNS = ("rank", "doc_id", "size")
PAIR_SCHEMA = ", ".join(
    f"{side} struct<rank long, doc_id long, size long>" for side in "ab"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of `width`-word shingles have a Jaccard similarity of at least
    `percent`. Words are split on ASCII whitespace and A-Z is lowercased. With the defaults, the LSH
    false negative probability is 5e-6 at the threshold and 6e-11 at 85% similarity. The likelihood
    prefilter rejects a true match with probability below `screen_risk`.
    """

    percent: int = 75
    width: int = 5
    bands: int = 32
    band_registers: int = 4
    screen_risk: float = 1e-7

    @property
    def sketch(self) -> SetSketch:
        return SetSketch(self.bands * self.band_registers)

    def hashed_set(self, text: bytes) -> np.ndarray:
        return distinct(shingle_hashes(hash_words(text.lower().split()), self.width))

    def is_enough(self, overlap, left_size, right_size):
        """Check if `overlap` shingles meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def links(self, left: bytes, right: bytes) -> bool:
        """Check exact Jaccard similarity against the threshold. Both texts need at least one word."""
        if left == right:
            return True
        left_set, right_set = (
            set(shingles(text.lower().split(), self.width)) for text in (left, right)
        )
        return self.is_enough(len(left_set & right_set), len(left_set), len(right_set))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    component) and `kept` (whether `doc_id` equals `component_id`). A text shorter than the shingle
    width is treated as one shingle. Null texts and texts with no words never match, even each other.
    Duplicate rows count once, rows with a null id are dropped and other columns are ignored.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, similarity),
            "doc_id long, size long, registers binary",
        )
    )
    members = _build_candidate_groups(sketches, similarity)
    candidate_ids = members.selectExpr(
        "explode(array(pivot.doc_id, doc_id)) as doc_id"
    ).distinct()
    candidate_texts = materialize(
        texts.join(materialize_lookup_table(candidate_ids), "doc_id")
    )

    labels = materialize(
        connected_components(
            _find_pivot_edges(members, sketches, candidate_texts, similarity)
        ).selectExpr("node.doc_id", "component.doc_id as component")
    )
    unresolved = _filter_linkable_members(
        _find_unresolved_members(members, labels), candidate_texts, similarity
    )
    if not unresolved.isEmpty():
        component_edges = _links_in_tiles(unresolved, candidate_texts, similarity)
        labels = materialize(_relabel(labels, connected_components(component_edges)))

    min_doc_ids = materialize(
        labels.groupBy("component").agg(F.min("doc_id").alias("least"))
    )
    return sketches.join(
        labels.join(min_doc_ids, "component"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "size as n_shingles",
        "coalesce(least, doc_id) as component_id",
        "coalesce(least, doc_id) = doc_id as kept",
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_document_chunks(batches):
        shingle_sets = [similarity.hashed_set(text) for text in as_bytes(chunk["text"])]
        registers = [row.tobytes() for row in similarity.sketch.of_sets(shingle_sets)]
        sizes = [len(hashes) for hashes in shingle_sets]
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "size": sizes, "registers": registers}
        )


def _build_candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `pivot` with the `NODE_COLUMNS` of every other document in its LSH buckets."""
    band_bytes = 2 * similarity.band_registers
    band_values = substring("registers", col("band") * band_bytes + 1, band_bytes)
    banded = (
        sketches.filter("size > 0")
        .withColumn("band", explode(sequence(lit(0), lit(similarity.bands - 1))))
        .select("doc_id", "size", xxhash64("band", band_values).alias("bucket"))
    )
    shared_buckets = materialize(banded.groupBy("bucket").count().filter("count > 1"))
    rank = -F.sum(col("count") - 1).over(Window.partitionBy("doc_id"))
    members = materialize(
        banded.join(shared_buckets, "bucket").withColumn("rank", rank)
    )
    pivots = materialize(
        members.groupBy("bucket").agg(F.min(struct(*NODE_COLUMNS)).alias("pivot"))
    )
    non_pivots = members.join(pivots, "bucket").filter("doc_id != pivot.doc_id")
    return materialize(non_pivots.select("pivot", *NODE_COLUMNS).distinct())


def _find_pivot_edges(
    members: DataFrame,
    sketches: DataFrame,
    suspects: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return verified edges from pivots `a` to members `b`, joining texts only after prefiltering."""
    pairs = members.select(col("pivot").alias("a"), struct(*NODE_COLUMNS).alias("b"))
    max_overlap = least("a.size", "b.size")
    size_filtered = pairs.filter(
        similarity.is_enough(max_overlap, col("a.size"), col("b.size"))
    )
    with_sketches = _join_both_sides(size_filtered, sketches, "registers")
    # Materialize so the two steps are not pipelined into one task, which would need two Python workers.
    prefiltered = materialize(
        with_sketches.mapInArrow(partial(_prefilter_pairs, similarity), PAIR_SCHEMA)
    )
    return _join_both_sides(prefiltered, suspects, "text").mapInArrow(
        partial(_verify_pairs, similarity), PAIR_SCHEMA
    )


def _join_both_sides(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    for side in "ba":
        values = lookup.select("doc_id", col(column).alias(f"{side}_{column}"))
        pairs = pairs.join(values, col(f"{side}.doc_id") == col("doc_id")).drop(
            "doc_id"
        )
    return pairs


def _prefilter_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sketch = similarity.sketch
    for batch in batches:
        registers = [
            sketch.decode(batch[f"{side}_registers"].to_pylist()) for side in "ab"
        ]
        sizes = [batch[side].field("size").to_numpy() for side in "ab"]
        likelihood = sketch.compare(*registers, *sizes)
        is_candidate = likelihood.may_reach(
            similarity.percent / 100, similarity.screen_risk
        )
        yield batch.select(["a", "b"]).filter(is_candidate)


def _verify_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(*(batch[f"{side}_text"].cast(pa.large_binary()) for side in "ab"))
        is_match = [
            similarity.links(left.as_py(), right.as_py()) for left, right in pairs
        ]
        yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))


def _find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of groups that span multiple components, with each group's `smallest` size."""
    labelled = materialize(
        members.join(labels, "doc_id", "left").selectExpr(
            "pivot.doc_id as crowd",
            "doc_id",
            "size",
            "coalesce(component, doc_id) as component",
        )
    )
    unresolved_groups = _find_cross_component_keys(
        labelled, "crowd", F.min("size").alias("smallest")
    )
    return materialize(labelled.join(unresolved_groups, "crowd"))


def _find_cross_component_keys(
    rows: DataFrame, key: str, *agg_exprs: Column
) -> DataFrame:
    """Return the values of `key` that occur in more than one `component`."""
    key_stats = rows.groupBy(key).agg(
        expr("min(component) != max(component) as is_mixed"), *agg_exprs
    )
    return materialize(key_stats.filter("is_mixed").drop("is_mixed"))


def _filter_linkable_members(
    members: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components to match within their group."""
    if members.isEmpty():
        return members
    documents = (
        members.select("doc_id", "component").distinct().join(suspects, "doc_id")
    )
    shingle_sets = documents.mapInArrow(
        partial(_hash_shingle_sets, similarity),
        "doc_id long, component long, set array<long>",
    )
    doc_shingles = materialize(shingle_sets).select(
        "doc_id", "component", explode("set").alias("shingle")
    )
    shared_counts = (
        doc_shingles.join(
            _find_cross_component_keys(doc_shingles, "shingle"), "shingle"
        )
        .groupBy("doc_id")
        .agg(count("*").alias("shared"))
    )
    best_case_size = greatest("shared", "smallest")
    can_match = similarity.is_enough(col("shared"), col("size"), best_case_size)
    return materialize(members.join(shared_counts, "doc_id").filter(can_match))


def _hash_shingle_sets(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_document_chunks(batches):
        shingle_sets = [similarity.hashed_set(text) for text in as_bytes(chunk["text"])]
        offsets = sizes_to_offsets([len(hashes) for hashes in shingle_sets]).astype(
            np.int32
        )
        shingle_lists = pa.ListArray.from_arrays(
            offsets, np.concatenate(shingle_sets).view(np.int64)
        )
        yield chunk.select(["doc_id", "component"]).append_column("set", shingle_lists)


def _links_in_tiles(
    members: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all components that can be merged within each group.

    Every such edge has an endpoint outside its group's largest component, so only those documents
    form the tile rows, while all group members form the columns. Tile sizes are heavily skewed, so
    range partitioning is used instead of hash partitioning to balance the tasks.
    """
    load = greatest(lit(1 / TILE_DOCUMENTS), col("size") / TILE_SHINGLES)
    grids = materialize(
        members.groupBy("crowd", "component")
        .agg(F.sum(load).alias("load"))
        .groupBy("crowd")
        .agg(
            expr("max(struct(load, component)).component as largest"),
            expr("ceil(sum(load) - max(load)) as height"),
            expr("ceil(sum(load)) as width"),
        )
        .filter("height > 0")
    )
    tile_row = when(
        col("component") != col("largest"), pmod(xxhash64("doc_id"), "height")
    )
    tiles_expr = """array_union(
        transform(sequence(0, height - 1), y -> (y as y, own_x as x)),
        if(own_y is null, array(), transform(sequence(0, width - 1), x -> (own_y as y, x as x))))"""
    return (
        members.join(grids, "crowd")
        .join(suspects, "doc_id")
        .withColumns({"own_y": tile_row, "own_x": pmod(xxhash64("doc_id"), "width")})
        .selectExpr("*", f"explode({tiles_expr}) as tile")
        .withColumns(
            {"is_row": expr("tile.y <=> own_y"), "is_column": expr("tile.x = own_x")}
        )
        .select("crowd", "tile", "is_row", "is_column", "component", "text")
        .repartitionByRange(get_partition_count(members.sparkSession), "crowd", "tile")
        .groupBy("crowd", "tile")
        .applyInArrow(
            lambda tile: _find_spanning_edges(similarity, tile), "a long, b long"
        )
    )


def _find_spanning_edges(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Intersect a tile's row and column shingle sets, verifying only pairs that merge components."""
    component = tile["component"].to_numpy()
    is_column = tile["is_column"].to_numpy()
    texts = as_bytes(tile["text"])
    shingle_sets = [similarity.hashed_set(text) for text in texts]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    offsets = sizes_to_offsets(sizes)
    shingle_ids = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    labels, edges = component.copy(), []
    for row in np.flatnonzero(tile["is_row"].to_numpy()):
        in_row_set = np.zeros(len(shingle_ids), np.int32)
        in_row_set[shingle_ids[offsets[row] : offsets[row + 1]]] = 1
        overlaps = np.add.reduceat(
            in_row_set.take(shingle_ids), offsets[:-1], dtype=np.int64
        )
        is_similar = similarity.is_enough(overlaps, sizes[row], sizes)
        for other in np.flatnonzero(is_similar & is_column & (labels != labels[row])):
            if labels[other] != labels[row] and similarity.links(
                texts[row], texts[other]
            ):
                edges.append((labels[row], labels[other]))
                labels[np.isin(labels, edges[-1])] = min(edges[-1])
    a, b = np.array(edges, np.int64).reshape(-1, 2).T.copy()
    return pa.table({"a": a, "b": b})


def _relabel(labels: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Update document labels using a mapping from old component (`node`) to merged `component`."""
    component_mapping = materialize(component_mapping.toDF("component", "into"))
    new_labels = component_mapping.selectExpr(
        "component as doc_id", "into as component"
    )
    return (
        labels.join(component_mapping, "component", "left")
        .selectExpr("doc_id", "coalesce(into, component) as component")
        .union(new_labels.join(labels, "doc_id", "anti"))
    )
