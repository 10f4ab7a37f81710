"""Approximate nearest neighbour search by cosine similarity, using a random projection forest.

The hyperplanes are fitted on a bounded sample, and every row is assigned to one leaf per tree. Each
query probes leaves from a priority queue shared by all trees. Rows and queries are then grouped by
leaf into tiles of bounded size, where the candidates are ranked exactly.

The number of leaves to probe depends far more on the data than on the leaf size, so it is tuned
against a brute-force search of all rows for a sample of the queries.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.batches import (
    concat_ranges,
    find_run_offsets,
    align_batches_to_groups,
)
from starsift.llm.frames import Materializer, workspace
from starsift.llm.projection_forest import Forest
from starsift.sources.scratch import materialize
from starsift.sources.tables import create_local_dataframe

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_PAIR_DTYPE = np.dtype([("query_id", "i8"), ("vec_id", "i8"), ("score", "f8")])
# The number of top-k pairs a task buffers before flushing, and the batch size for rescoring.
_HELD_PAIRS, _RESCORED_PAIRS = 1 << 18, 1 << 12


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding ``k`` neighbours per query at a target ``recall``.

    The trees are fitted on at most ``sample_size`` vectors, and are as deep as that sample allows
    for leaves of ``leaf_size`` rows. At most ``test_queries`` queries are searched by brute force.
    A tile holds up to roughly ``tile_size`` rows and the same number of queries.
    """

    k: int = 5
    recall: float = 0.97
    n_trees: int = 12
    leaf_size: int = 48
    sample_size: int = 32_768
    test_queries: int = 256
    tile_size: int = 1024
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's neighbours, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    cosine similarity in double precision, and ties are broken by ascending ``vec_id``.

    A row is skipped if its id is null, or if its vector is null, is zero, contains a null or
    non-finite component, or does not have the most common dimension. Rows with the same id are
    deduplicated by keeping the smallest vector. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    with workspace(spark) as store:
        candidates, dimension = _select_candidates(vectors, config.k, store)
        queries = store(
            _clean_vectors(queries).filter(F.size("embedding") == dimension)
        )
        if queries.isEmpty():
            return _rank_top_k(
                create_local_dataframe(spark, [], _PAIR_SCHEMA), config.k
            )

        forest = _fit_forest(candidates, config)
        n_probes = _tune_leaf_probes(candidates, queries, forest, config)
        routed_candidates = _with_leaves(candidates, forest.leaves, is_query=False)
        routed_queries = _with_leaves(
            queries, partial(forest.first_leaves, count=n_probes), is_query=True
        )
        routed = materialize(routed_candidates.union(routed_queries))
    tiles = _build_tiles(routed, config.tile_size).repartition("tile")
    sorted_tiles = tiles.sortWithinPartitions("tile", "is_query")
    return _rank_top_k(
        sorted_tiles.mapInArrow(partial(_search_tiles, k=config.k), _PAIR_SCHEMA),
        config.k,
    )


def _select_candidates(
    vectors: DataFrame, k: int, store: Materializer
) -> tuple[DataFrame, int]:
    """Return the materialized rows that can appear in a query's top ``k``, and their dimension.

    Identical vectors tie, and ties are broken by ascending id, so only the first ``k`` duplicates
    other than the query itself can be returned. Spark prunes the duplicates before the shuffle.
    """
    with workspace(vectors.sparkSession) as store_temp:
        valid_vectors = store_temp(_clean_vectors(vectors))
        dimension_counts = valid_vectors.groupBy(
            F.size("embedding").alias("length")
        ).count()
        dimension, _ = dimension_counts.orderBy(F.desc("count"), "length").first() or (
            0,
            0,
        )
        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        ranked = valid_vectors.filter(F.size("embedding") == dimension).withColumn(
            "copy", duplicate_rank
        )
        return store(ranked.filter(F.col("copy") <= k + 1).drop("copy")), dimension


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("embedding"))


def _sample_vectors(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and unit vectors of at most ``size`` rows, sampled by hash."""
    n_rows = vectors.count()
    # Filter first so that each task does not send its own ``size`` rows.
    prefiltered = vectors.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(n_rows)) < 2 * size + 20
    )
    table = prefiltered.orderBy(F.hash("vec_id"), "vec_id").limit(size).toArrow()
    return table["vec_id"].to_numpy(), _normalize_embeddings(
        table["embedding"].combine_chunks()
    )


def _fit_forest(candidates: DataFrame, config: SearchConfig) -> Forest:
    sample = np.unique(
        _sample_vectors(candidates, config.sample_size)[1].astype(np.float32), axis=0
    )
    # Keep more than k sampled vectors per leaf so that every query finds enough neighbours.
    n_leaves = max(
        1, min(candidates.count() // config.leaf_size, len(sample) // (config.k + 1))
    )
    return Forest.fit(sample, config.n_trees, n_leaves.bit_length() - 1, config.seed)


def _tune_leaf_probes(
    candidates: DataFrame, queries: DataFrame, forest: Forest, config: SearchConfig
) -> int:
    """Return the fewest probes (at least ``n_trees``) that meet the recall target on a sample."""
    test_ids, test_vectors = _sample_vectors(queries, config.test_queries)
    brute_force = partial(
        _search_brute_force, query_ids=test_ids, queries=test_vectors, k=config.k
    )
    ground_truth = F.broadcast(
        _rank_top_k(candidates.mapInArrow(brute_force, _PAIR_SCHEMA), config.k)
    )
    ground_truth = candidates.join(ground_truth, "vec_id").toArrow()
    if not len(ground_truth):
        return config.n_trees
    true_leaves = forest.leaves(
        _normalize_embeddings(ground_truth["embedding"].combine_chunks())
    )
    probe_counts = []
    for query_id, query in zip(test_ids, test_vectors):
        missing = [
            set(leaves)
            for leaves in true_leaves[
                ground_truth["query_id"].to_numpy() == query_id
            ].tolist()
        ]
        probes = enumerate(forest.visit(query), 1)
        while missing:
            n_probes, leaf = next(probes)
            probe_counts += [n_probes for leaves in missing if leaf in leaves]
            missing = [leaves for leaves in missing if leaf not in leaves]
    return max(
        config.n_trees, int(np.quantile(probe_counts, config.recall, method="higher"))
    )


def _with_leaves(vectors: DataFrame, route: Callable, is_query: bool) -> DataFrame:
    @F.arrow_udf("array<int>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            list(route(_normalize_embeddings(embeddings))), pa.list_(pa.int32())
        )

    return vectors.withColumns(
        {"is_query": F.lit(is_query), "leaves": assign_leaves("embedding")}
    )


def _build_tiles(routed: DataFrame, tile_size: int) -> DataFrame:
    """Split each leaf's rows and queries into blocks, and replicate each block to its tiles."""
    is_query = F.col("is_query")
    leaf_entries = routed.withColumn("leaf", F.explode("leaves"))
    block_counts = leaf_entries.groupBy("leaf").agg(
        F.ceil(F.count_if(is_query) / tile_size).alias("query_blocks"),
        F.ceil(F.count_if(~is_query) / tile_size).alias("row_blocks"),
    )
    n_blocks = F.when(is_query, F.col("query_blocks")).otherwise(F.col("row_blocks"))
    n_other_blocks = F.col("query_blocks") + F.col("row_blocks") - n_blocks
    block = F.pmod(F.xxhash64("vec_id"), n_blocks)
    other_block = F.col("other")
    block_pair = F.when(is_query, F.array(block, other_block)).otherwise(
        F.array(other_block, block)
    )
    tile = F.xxhash64("leaf", block_pair)
    return (
        # Safe to broadcast: the sample size bounds the number of leaves.
        leaf_entries.join(
            F.broadcast(block_counts.filter("query_blocks > 0 AND row_blocks > 0")),
            "leaf",
        )
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), n_other_blocks - 1))
        )
        .select(tile.alias("tile"), "is_query", "vec_id", "embedding")
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct pairs. Duplicates from several trees share a rank."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    def search_batch(
        batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        ids = batch["vec_id"].to_numpy()
        vectors = _normalize_embeddings(batch["embedding"])
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(tile_offsets):
            query_start = end - is_query[start:end].sum()
            rows = slice(start, query_start)
            queries = slice(query_start, end)
            yield _search_block(
                ids[queries], vectors[queries], ids[rows], vectors[rows], k
            )

    groups = align_batches_to_groups(batches, ["tile"])
    return _merge_top_k(
        (np.concatenate(list(search_batch(*group))) for group in groups), k
    )


def _search_brute_force(
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    blocks = (
        (batch["vec_id"].to_numpy(), _normalize_embeddings(batch["embedding"]))
        for batch in batches
    )
    return _merge_top_k(
        (_search_block(query_ids, queries, *block, k) for block in blocks), k
    )


def _search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return each query's top ``k`` rows, considering every row that ties with them.

    Rounding in a matrix product varies by position, so the selected pairs are rescored
    individually. Identical vectors then get exactly the same score in every tile.
    """
    approx_scores = queries @ rows.T
    approx_scores[query_ids[:, None] == row_ids] = -np.inf
    kth = -min(k, len(rows))
    threshold = (
        np.maximum(np.partition(approx_scores, kth, axis=1)[:, kth, None], -2) - 1e-12
    )
    query_indices, row_indices = np.nonzero(approx_scores >= threshold)
    pairs = np.empty(len(query_indices), _PAIR_DTYPE)
    pairs["query_id"], pairs["vec_id"] = query_ids[query_indices], row_ids[row_indices]
    for start in range(0, len(pairs), _RESCORED_PAIRS):
        chunk = slice(start, start + _RESCORED_PAIRS)
        pairs["score"][chunk] = (
            queries[query_indices[chunk]] * rows[row_indices[chunk]]
        ).sum(axis=1)
    return _select_top_k_pairs(pairs, k) if len(pairs) > k * len(queries) else pairs


def _select_top_k_pairs(pairs: np.ndarray, k: int) -> np.ndarray:
    pairs = pairs[np.lexsort((pairs["vec_id"], -pairs["score"], pairs["query_id"]))]
    pairs = pairs[find_run_offsets(pairs["query_id"], pairs["vec_id"])[:-1]]
    query_offsets = find_run_offsets(pairs["query_id"])
    return pairs[
        concat_ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), k))
    ]


def _merge_top_k(
    partial_results: Iterator[np.ndarray], k: int
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(pairs: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({name: pairs[name] for name in _PAIR_DTYPE.names})

    buffer = np.empty(0, _PAIR_DTYPE)
    for pairs in partial_results:
        buffer = _select_top_k_pairs(np.concatenate([buffer, pairs]), k)
        if len(buffer) > _HELD_PAIRS:
            yield to_record_batch(buffer)
            buffer = buffer[:0]
    yield to_record_batch(buffer)
