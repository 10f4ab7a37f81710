"""Bin packing of chunks into as few sequences as possible.

Spark builds a histogram of chunk lengths, and a linear program over it determines how many
sequences to fill with each pattern. Spark then ranks the chunks of each length and assigns their
positions. Neither the plan size nor the task size grows with the corpus.
"""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import array_literal, column
from starsift.llm.packing_plan import SequenceBatch, plan_sequences
from starsift.sources.scratch import materialize
from starsift.sources.tables import broadcast_if_small, create_local_dataframe

_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, times int, offset long"


def pack_chunks(chunks: DataFrame, capacity: int, lane_rows: int = 2_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) based on the ``length`` column.

    Both are null if the length is null or outside 1 to ``capacity``. Duplicate rows each get their
    own position, and empty input returns an empty DataFrame. To avoid skew, chunks of the same
    length are ranked in salted buckets (lanes) of about ``lane_rows`` rows, which spreads the most
    common length over many tasks.
    """
    materialized = materialize(
        chunks.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    )
    length = F.col("piece.length").cast("long")
    is_valid = F.coalesce(length.between(1, capacity), F.lit(False))
    valid_chunks = materialized.filter(is_valid).select(
        "piece",
        length.alias("length"),
        F.xxhash64("piece", "_metadata.row_index").alias("draw"),
        F.xxhash64("_metadata.file_name").alias("tie_break"),
    )
    demand = np.zeros(capacity + 1, np.int64)
    for chunk_length, count in valid_chunks.groupBy("length").count().collect():
        demand[chunk_length] = count

    placements = create_local_dataframe(
        chunks.sparkSession,
        _build_placements(plan_sequences(demand)),
        _PLACEMENT_SCHEMA,
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    packed_chunks = (
        _rank_within_length(valid_chunks, demand // lane_rows + 1)
        .join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            "piece",
            F.expr("first_sequence + (rank - first_rank) DIV times").alias(
                "sequence_id"
            ),
            (F.col("offset") + relative_rank % F.col("times") * F.col("length")).alias(
                "offset"
            ),
        )
    )
    all_chunks = packed_chunks.unionByName(
        materialized.filter(~is_valid), allowMissingColumns=True
    )
    return all_chunks.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame, ids_column: str = "ids") -> DataFrame:
    """Return one row per sequence with its concatenated token ids and chunk start ``offsets``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", column(ids_column).alias("ids")))
    )
    sequences = packed_chunks.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return sequences.agg(parts.alias("parts")).select(
        "sequence_id",
        F.col("parts.offset").alias("offsets"),
        concatenated_ids.alias(ids_column),
    )


def _rank_within_length(chunks: DataFrame, bucket_counts: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` within each length that is deterministic across task retries."""
    n_buckets = array_literal(bucket_counts.tolist(), "long")[
        F.col("length").cast("int")
    ]
    salted = chunks.withColumn("lane", F.pmod("draw", n_buckets))
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", n_preceding.alias("rank"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw", "tie_break")
    )
    return (
        salted.withColumn("place", rank_in_bucket)
        .join(broadcast_if_small(materialize(bucket_offsets)), ["length", "lane"])
        .select("piece", "length", (F.col("rank") + F.col("place") - 1).alias("rank"))
    )


def _build_placements(plan: list[SequenceBatch]) -> list[tuple]:
    """Map the rank ranges of each chunk length to batches of sequences."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, copies in plan:
        offset = 0
        for length, count in pattern:
            end_rank = next_rank[length] + copies * count
            placements.append(
                (length, next_rank[length], end_rank, first_sequence, count, offset)
            )
            next_rank[length], offset = end_rank, offset + length * count
        first_sequence += copies
    return placements
