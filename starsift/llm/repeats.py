"""Exact substring deduplication using a suffix array sorted only up to the minimum match length.

Suffixes that share their first ``window`` bytes must land in the same task, but shuffling them
individually would move ``window`` times the corpus size. The first pass therefore buckets each
suffix by the minimizer of its window. Adjacent suffixes usually share a minimizer and are shuffled
as a single *run*. Bytes are fetched and radix-sorted only for runs whose minimizer occurs at least
twice. Hashes only determine partitioning; equality is always checked on the actual bytes.

Skewed buckets are salted into slices. Each slice resolves its local duplicates and forwards one
suffix per distinct window to the next level, where longer minimizers split the bucket further.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.batches import (
    as_bytes,
    extract_byte_ranges,
    parent_indices,
    concat_ranges,
    slice_by_size,
    slice_by_text_bytes,
    align_batches_to_groups,
)
from starsift.llm.frames import (
    Materializer,
    content_hash,
    join_lookup_table,
    text_or_empty,
    text_udf,
    with_struct_fields,
    workspace,
)
from starsift.llm.suffix_sort import DIGIT_BYTES, find_minimizer_runs, sort_suffixes
from starsift.sources.scratch import materialize, temporary_table

# Longer texts are split into overlapping chunks that separate tasks can process.
_SUFFIXES_PER_CHUNK = 1 << 18
# Number of suffixes hashed or sorted at a time, small enough for the arrays to fit in CPU cache.
_SUFFIXES_PER_BATCH = 1 << 15

_RUN_SCHEMA = (
    "key binary, start int, bucket long, first int, n_suffixes int, n_seeds int"
)
_SEGMENT_SCHEMA = "bucket long, n_slices long, key binary, start int, data binary"
_SORT_OUTPUT_SCHEMA = "key binary, start int, end int, data binary"
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start int, end int>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 200, slice_suffixes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Texts are UTF-8. All occurrences are removed, within or across texts, including overlapping
    ones. Matches never cross a text boundary. Adds ``n_bytes``, ``n_removed``, ``removed`` (merged
    spans, end exclusive) and ``kept`` (the remaining bytes; binary, since removal may split a
    character). Buckets with more than ``slice_suffixes`` suffixes are sorted in slices of roughly
    that size, which doesn't affect the result.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Ids are
    ignored and may be null or duplicated; duplicate rows count as duplicate text. Empty input
    produces empty output.
    """
    if window < DIGIT_BYTES:
        raise ValueError(f"the window must have {DIGIT_BYTES} bytes or more")
    with workspace(docs.sparkSession) as materializer:
        chunks, spans_by_level = _split_into_chunks(docs, window), []
        for seed in (window // 3, window - window // 12, window):
            level_output = _sort_level(
                chunks, window, max(seed, DIGIT_BYTES), slice_suffixes, materializer
            )
            spans_by_level.append(level_output.filter(F.col("data").isNull()))
            chunks = level_output.filter(F.col("data").isNotNull()).drop("end")
            if chunks.isEmpty():
                break
        spans = reduce(DataFrame.unionByName, spans_by_level).groupBy("key")
        spans = materialize(
            spans.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        )
    joined, match_col = join_lookup_table(docs, content_hash(text_or_empty()), spans)
    result = text_udf(_remove_spans, _RESULT_SCHEMA)(
        text_or_empty().cast("binary"), F.col(match_col)["spans"]
    )
    return with_struct_fields(joined, result).drop(match_col)


def _split_into_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into ``(key, start, data)`` chunks, with each window in exactly one chunk."""
    data = F.col("text").cast("binary")
    texts = docs.filter(F.length(data) >= window).select(
        content_hash(data).alias("key"), data.alias("data")
    )
    starts = F.sequence(F.lit(0), F.length("data") - window, F.lit(_SUFFIXES_PER_CHUNK))
    chunk = F.substring(
        "data", F.col("start") + 1, F.lit(_SUFFIXES_PER_CHUNK + window - 1)
    )
    return texts.withColumn("start", F.explode(starts)).withColumn("data", chunk)


def _sort_level(
    chunks: DataFrame,
    window: int,
    seed: int,
    slice_suffixes: int,
    materializer: Materializer,
) -> DataFrame:
    """Return this level's duplicate spans (null ``data``) and the chunks for the next level."""
    runs = chunks.mapInArrow(
        partial(_list_minimizer_runs, window=window, seed=seed), _RUN_SCHEMA
    )
    # When seed == window, a bucket holds one distinct window, forwarded once per earlier slice.
    n_slices = (
        F.ceil(F.col("size") / slice_suffixes)
        if seed < window
        else F.lit(1).cast("long")
    )
    with temporary_table(runs) as runs:
        bucket_sizes = (
            runs.groupBy("bucket")
            .sum("n_suffixes", "n_seeds")
            .toDF("bucket", "size", "seeds")
        )
        candidate_buckets = materializer(
            bucket_sizes.filter("seeds > 1").select(
                "bucket", n_slices.alias("n_slices")
            )
        )
        run = F.struct("bucket", "n_slices", "first", "n_suffixes")
        candidate_runs = runs.join(candidate_buckets, "bucket").groupBy("key", "start")
        candidate_runs = materializer(
            candidate_runs.agg(F.collect_set(run).alias("runs"))
        )

    # Two copies of a chunk suffice to detect a duplicate, and Spark prunes extras before the shuffle.
    copy_number = F.row_number().over(
        Window.partitionBy("key", "start").orderBy(F.length("data"))
    )
    capped_chunks = (
        chunks.withColumn("copy", copy_number).filter("copy <= 2").drop("copy")
    )
    segments = capped_chunks.join(candidate_runs, ["key", "start"]).mapInArrow(
        partial(_extract_run_segments, window=window), _SEGMENT_SCHEMA
    )
    return materializer(
        segments.withColumn(
            "slice", F.pmod(F.xxhash64("key", "start"), F.col("n_slices"))
        )
        .repartition("bucket", "slice")
        .sortWithinPartitions("bucket", "slice", "key", "start")
        .mapInArrow(partial(_sort_buckets, window=window), _SORT_OUTPUT_SCHEMA)
    )


def _list_minimizer_runs(
    batches: Iterator[pa.RecordBatch], window: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["data"], _SUFFIXES_PER_BATCH):
            chunks = batch[row_slice]
            runs = find_minimizer_runs(*as_bytes(chunks["data"]), window, seed)
            yield pa.record_batch(
                {
                    "key": chunks["key"].take(runs.text),
                    "start": chunks["start"].take(runs.text),
                    "bucket": runs.minimizer.view(np.int64),
                    "first": runs.first.astype(np.int32),
                    "n_suffixes": runs.n_suffixes.astype(np.int32),
                    "n_seeds": runs.n_seeds.astype(np.int32),
                }
            )


def _extract_run_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["data"]):
            chunks = batch[row_slice]
            data, offsets = as_bytes(chunks["data"])
            chunk_idx = parent_indices(chunks["runs"].value_lengths())
            runs = chunks["runs"].flatten()
            run_starts = runs.field("first").to_numpy()
            counts = runs.field("n_suffixes").to_numpy()
            buffer_starts = offsets[chunk_idx] + run_starts
            yield pa.record_batch(
                {
                    "bucket": runs.field("bucket"),
                    "n_slices": runs.field("n_slices"),
                    "key": chunks["key"].take(chunk_idx),
                    "start": chunks["start"].to_numpy()[chunk_idx] + run_starts,
                    "data": extract_byte_ranges(
                        data, buffer_starts, buffer_starts + counts + window - 1
                    ),
                }
            )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, group_offsets in align_batches_to_groups(batches, ["bucket", "slice"]):
        counts = np.diff(as_bytes(batch["data"])[1]) - window + 1
        buckets = parent_indices(np.diff(group_offsets))
        for group_slice in slice_by_size(
            np.add.reduceat(counts, group_offsets[:-1]), _SUFFIXES_PER_BATCH
        ):
            row_slice = slice(
                group_offsets[group_slice.start], group_offsets[group_slice.stop]
            )
            yield from _sort_segments(batch[row_slice], buckets[row_slice], window)


def _sort_segments(
    segments: pa.RecordBatch, buckets: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = as_bytes(segments["data"])
    counts = np.diff(offsets) - window + 1
    starts = concat_ranges(offsets[:-1], counts)
    duplicate_starts, group_offsets = sort_suffixes(
        data, starts, np.repeat(buckets, counts), window
    )

    is_duplicate, is_forwarded = np.zeros((2, len(data)), bool)
    is_duplicate[duplicate_starts] = True
    is_forwarded[starts] = np.repeat(segments["n_slices"].to_numpy() > 1, counts)
    is_forwarded[np.delete(duplicate_starts, group_offsets[:-1])] = False
    for mask, with_data in ((is_duplicate, False), (is_forwarded, True)):
        transitions = np.flatnonzero(np.diff(mask, prepend=False))
        begin = transitions[::2]
        end = transitions[1::2] + window - 1
        segment_idx = np.searchsorted(offsets, begin, side="right") - 1
        shift = segments["start"].to_numpy()[segment_idx] - offsets[segment_idx]
        yield pa.record_batch(
            {
                "key": segments["key"].take(segment_idx),
                "start": (begin + shift).astype(np.int32),
                "end": (end + shift).astype(np.int32),
                "data": (
                    extract_byte_ranges(data, begin, end)
                    if with_data
                    else pa.nulls(len(end), "binary")
                ),
            }
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = as_bytes(texts)
    text_idx, flat_spans = (
        parent_indices(spans.value_lengths().fill_null(0)),
        spans.flatten(),
    )
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = (
        np.sort(flat_spans.field(name).to_numpy() + padded_offsets[text_idx])
        for name in ("start", "end")
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    text_idx = text_idx[is_new_span]
    starts = starts[is_new_span] - padded_offsets[text_idx]
    ends = ends[np.roll(is_new_span, -1)] - padded_offsets[text_idx]

    n_removed = np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64)
    kept_ends = np.cumsum(np.diff(offsets) - n_removed)
    kept_bytes = np.delete(
        data, concat_ranges(starts + offsets[text_idx], ends - starts)
    )
    removed_spans = pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(offsets))),
        pa.StructArray.from_arrays(
            [starts.astype("i4"), ends.astype("i4")], ["start", "end"]
        ),
    )
    return pa.StructArray.from_arrays(
        [
            np.diff(offsets),
            n_removed,
            removed_spans,
            extract_byte_ranges(kept_bytes, np.r_[0, kept_ends[:-1]], kept_ends),
        ],
        ["n_bytes", "n_removed", "removed", "kept"],
    )
