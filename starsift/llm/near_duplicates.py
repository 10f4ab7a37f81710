"""Near-duplicate detection using a Chosen Path set similarity join.

Exact duplicates are collapsed into one *vertex*. Vertices are routed through the trees as 16-byte
rows, and text is joined back only for those that share a leaf. Leaves with the same minimum vertex
(their *anchor*) are merged into one candidate group, which avoids comparing a pair once per tree.
Each task compares full shingle sets within a *tile* of bounded size and returns only a spanning
forest of the matches, never all matching pairs.

A group that is too large for one tile is first split into disjoint tiles. This merges most of a
large near-duplicate cluster into one component, within which further edges are redundant. Only the
group's members outside that component are then compared with all other members.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.batches import (
    as_bytes,
    from_bytes,
    parent_indices,
    slice_by_size,
    slice_by_text_bytes,
    align_batches_to_groups,
)
from starsift.llm.chosen_path import ChosenPath
from starsift.llm.components import connected_components
from starsift.llm.frames import (
    Materializer,
    content_hash,
    join_lookup_table,
    text_or_empty,
    text_udf,
    unique_column_name,
    with_struct_fields,
    workspace,
)
from starsift.sources.scratch import materialize, temporary_table
from starsift.sources.tables import compact_if_small

# A text's weight in a tile (the "seats" column) is its shingle count divided by this, at least 1.
_SHINGLES_PER_WEIGHT_UNIT = 1024
_NODE_BATCH_SIZE = 1 << 16


def group_near_duplicates(
    docs: DataFrame, join: ChosenPath = ChosenPath()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum ``doc_id``) and ``kept``.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer words
    than the shingle size forms one shingle. Every match is verified on the full sets of 64-bit
    shingle hashes. ``kept`` is true where ``doc_id`` equals ``component_id``.

    Null texts and texts without words never match. Null ids sort last. Rows that share an id are
    evaluated on their own texts, and duplicate rows get the same result. Empty input returns an
    empty DataFrame.
    """
    joined, match_name = join_lookup_table(
        docs, content_hash(text_or_empty()), _assign_components(docs, join)
    )
    match = F.col(match_name)
    component_id = F.when(match.isNull(), F.col("doc_id")).otherwise(
        match["component_id"]
    )
    result_fields = F.struct(
        F.coalesce(match["n_shingles"], F.lit(0)).alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )
    return with_struct_fields(joined, result_fields).drop(match_name)


def drop_near_duplicates(docs: DataFrame, join: ChosenPath = ChosenPath()) -> DataFrame:
    """Keep exactly one row per group (the one with the smallest id) and all rows without words."""
    representatives = _assign_components(docs, join).filter("is_keeper")
    representatives = representatives.select(
        F.struct("key", F.col("component_id").alias("doc_id")).alias("key"), "is_keeper"
    )
    key_name = unique_column_name(docs, "identity")
    row_number_name = unique_column_name(docs, "copy")
    numbered = docs.withColumn(
        key_name, F.struct(content_hash(text_or_empty()).alias("key"), "doc_id")
    ).withColumn(
        row_number_name,
        F.row_number().over(Window.partitionBy(key_name).orderBy(F.lit(0))),
    )
    joined, match_name = join_lookup_table(numbered, F.col(key_name), representatives)
    is_blank = ~text_or_empty().rlike(r"[^\x20\x09-\x0D]")
    return joined.filter(
        is_blank | F.col(match_name).isNotNull() & (F.col(row_number_name) == 1)
    ).drop(key_name, row_number_name, match_name)


def _assign_components(docs: DataFrame, join: ChosenPath) -> DataFrame:
    """Materialize ``(key, n_shingles, component_id, is_keeper)`` per distinct non-blank text."""
    keyed_docs = docs.select(
        "doc_id", "text", content_hash(text_or_empty()).alias("key")
    )
    with workspace(docs.sparkSession) as store:
        with workspace(docs.sparkSession) as store_temp:
            signatures = store_temp(_build_vertices(keyed_docs, join))
            candidates = store(
                compact_if_small(_find_candidate_groups(signatures, join, store_temp))
            )
            vertices = store(signatures.drop("tokens"))
        candidate_docs = keyed_docs.join(
            candidates.select("key", "vertex").hint("shuffle_hash"), "key"
        )
        texts = store(
            candidate_docs.groupBy("vertex").agg(F.first("text").alias("text"))
        )
        members = candidates.select(
            F.explode("anchors").alias("anchor"), "vertex", "seats"
        )
        roots = _link_within_groups(members, texts, join, store)

        labeled = vertices.join(roots, "vertex", "left")
        labeled = labeled.withColumn("root", F.coalesce("root", "vertex"))
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
        representatives = labeled.groupBy("root").agg(F.count("*"), F.min(sort_key))
        representatives = (
            representatives.toDF("root", "size", "keeper")
            .filter("size > 1")
            .drop("size")
        )
        is_singleton = F.col("keeper").isNull()
        representative = F.col("keeper")
        assignments = labeled.join(
            store(compact_if_small(representatives)), "root", "left"
        ).select(
            "key",
            "n_shingles",
            F.when(is_singleton, F.col("doc_id"))
            .otherwise(representative["doc_id"])
            .alias("component_id"),
            (is_singleton | (representative["key"] == F.col("key"))).alias("is_keeper"),
        )
        return materialize(compact_if_small(assignments))


def _build_vertices(keyed_docs: DataFrame, join: ChosenPath) -> DataFrame:
    minhash_udf = text_udf(
        partial(_compute_minhash_signatures, join=join),
        "n_shingles long, tokens binary",
    )
    deduplicated = (
        keyed_docs.withColumn("sketch", minhash_udf("text"))
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    )
    vertex = F.monotonically_increasing_id().alias("vertex")
    return deduplicated.filter("sketch.n_shingles > 0").select(
        vertex, "key", "doc_id", "sketch.*"
    )


def _find_candidate_groups(
    vertices: DataFrame, join: ChosenPath, store: Materializer
) -> DataFrame:
    """Return ``(vertex, key, seats, anchors)`` for every vertex that shares a leaf with another."""
    roots = F.sequence(F.lit(1).cast("long"), F.lit(join.n_trees))
    frontier = vertices.select("vertex", "tokens", roots.alias("nodes"))
    leaves = []
    for passes_left in reversed(range(join.passes)):
        expanded = frontier.mapInArrow(
            partial(_expand_tree_nodes, join=join), "node long, vertex long"
        )
        with temporary_table(expanded) as expanded:
            node_stats = expanded.groupBy("node").agg(F.count("*"), F.min("vertex"))
            shared_nodes = store(
                compact_if_small(
                    node_stats.toDF("node", "size", "anchor").filter("size > 1")
                )
            )
            members = store(compact_if_small(expanded.join(shared_nodes, "node")))
        should_split = (F.col("size") > join.leaf_size) & F.lit(passes_left > 0)
        leaves.append(members.filter(~should_split).select("anchor", "vertex"))
        if members.filter(should_split).isEmpty():
            break
        nodes_to_split = F.collect_list("node").alias("nodes")
        frontier = members.filter(should_split).groupBy("vertex").agg(nodes_to_split)
        frontier = compact_if_small(
            frontier.join(vertices.select("vertex", "tokens"), "vertex")
        )
    weight = F.greatest(
        F.col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT, F.lit(1)
    ).alias("seats")
    anchors = (
        reduce(DataFrame.union, leaves).groupBy("vertex").agg(F.collect_set("anchor"))
    )
    return (
        anchors.toDF("vertex", "anchors")
        .join(vertices, "vertex")
        .select("vertex", "key", weight, "anchors")
    )


def _link_within_groups(
    members: DataFrame, texts: DataFrame, join: ChosenPath, store: Materializer
) -> DataFrame:
    """Return ``(vertex, root)``, the connected components of all matches within groups."""

    def count_blocks(weight: Column) -> Column:
        return F.ceil(F.sum(weight) / join.leaf_size)

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_text = tiles.join(texts, "vertex").repartition("tile")
        sorted_tiles = with_text.sortWithinPartitions("tile", "vertex")
        return sorted_tiles.mapInArrow(
            partial(_compare_tiles, join=join), "vertex long, root long"
        )

    member_hash = F.xxhash64("anchor", "vertex")
    weight = F.col("seats")
    groups = members.groupBy("anchor").agg(count_blocks(weight).alias("n_blocks"))
    groups = store(compact_if_small(groups))
    tile = F.xxhash64("anchor", F.pmod(member_hash, F.col("n_blocks"))).alias("tile")
    roots = connected_components(
        find_edges(members.join(groups, "anchor").select(tile, "vertex"))
    )
    large_groups = groups.filter("n_blocks > 1")
    if large_groups.isEmpty():
        return roots

    large_group_members = members.join(large_groups, "anchor").join(
        roots, "vertex", "left"
    )
    large_group_members = store(
        large_group_members.withColumn("root", F.coalesce("root", "vertex"))
    )
    component_weights = large_group_members.groupBy("anchor", "root").agg(
        F.sum(weight).alias("seats")
    )
    largest_components = component_weights.groupBy("anchor").agg(
        F.max(F.struct("seats", "root"))["root"].alias("main"),
        F.ceil(F.max(weight) / join.leaf_size).alias("n_inside"),
        F.ceil((F.sum(weight) - F.max(weight)) / join.leaf_size).alias("n_outside"),
    )
    unresolved = large_group_members.join(
        store(compact_if_small(largest_components.filter("n_outside > 0"))), "anchor"
    )
    return connected_components(
        roots.union(find_edges(_build_unmatched_tiles(unresolved, member_hash)))
    )


def _build_unmatched_tiles(members: DataFrame, member_hash: Column) -> DataFrame:
    """Pair each block outside a group's largest component with every other block in the group."""
    in_largest = F.col("root") == F.col("main")
    n_inside = F.col("n_inside")
    n_outside = F.col("n_outside")
    block = F.when(in_largest, n_outside + F.pmod(member_hash, n_inside)).otherwise(
        F.pmod(member_hash, n_outside)
    )
    n_partners = F.when(in_largest, n_outside).otherwise(n_outside + n_inside)
    partner_blocks = F.array_remove(
        F.sequence(F.lit(0).cast("long"), n_partners - 1), block
    )
    tile = F.xxhash64("anchor", F.least(block, "partner"), F.greatest(block, "partner"))
    return members.withColumn("partner", F.explode(partner_blocks)).select(
        tile.alias("tile"), "vertex"
    )


def _compute_minhash_signatures(texts: pa.Array, join: ChosenPath) -> pa.Array:
    shingle_hashes = join.shingles(texts)
    tokens = join.minwise_tokens(shingle_hashes)
    packed_tokens = from_bytes(
        tokens, np.arange(len(texts) + 1) * tokens[0].nbytes
    ).cast(pa.binary())
    shingle_counts = pa.array(
        [len(shingles) for shingles in shingle_hashes.sets()], pa.int64()
    )
    return pa.StructArray.from_arrays(
        [shingle_counts, packed_tokens], ["n_shingles", "tokens"]
    )


def _expand_tree_nodes(
    batches: Iterator[pa.RecordBatch], join: ChosenPath
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_nodes = batch["nodes"].value_lengths().to_numpy()
        for chunk in slice_by_size(n_nodes, _NODE_BATCH_SIZE):
            rows = batch[chunk]
            tokens = as_bytes(rows["tokens"])[0].view(np.uint32).reshape(len(rows), -1)
            nodes = rows["nodes"].flatten().to_numpy().view(np.uint64)
            nodes, row_indices = join.descend(
                nodes, parent_indices(n_nodes[chunk]), tokens
            )
            vertices = rows["vertex"].take(row_indices)
            yield pa.record_batch({"node": nodes.view(np.int64), "vertex": vertices})


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], join: ChosenPath
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in align_batches_to_groups(batches, ["tile"]):
        texts, vertices = batch["text"], batch["vertex"].to_numpy()
        shingle_sets = (
            s
            for chunk in slice_by_text_bytes(texts)
            for s in join.shingles(texts[chunk]).sets()
        )
        root_indices = [
            start + join.link([next(shingle_sets) for _ in range(start, end)])
            for start, end in pairwise(tile_offsets)
        ]
        roots = vertices[np.concatenate(root_indices)]
        yield pa.record_batch({"vertex": vertices, "root": roots}).filter(
            vertices != roots
        )
