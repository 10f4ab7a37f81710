"""Detect short benchmark items in long documents using size-partitioned MinHash.

A document can fully contain an item while their Jaccard similarity is near zero, so no single
signature length suits all pairs. As in LSH Ensemble (Zhu et al., 2016), documents are
partitioned by size, and each partition is searched with a signature length that is tuned to its
upper bound and the item's size. Signatures come from one-permutation MinHash with a power-of-two
bin count. The bins nest, so one sketch of a text holds its signatures of all lengths.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import sizes_to_offsets, parent_indices, slice_by_text_bytes
from starsift.llm.frames import (
    content_hash,
    join_lookup_table,
    text_or_empty,
    text_udf,
    unique_column_name,
    with_struct_fields,
    workspace,
)
from starsift.llm.words import ALPHANUMERIC, Hashes, hash_words, shingles
from starsift.sources.scratch import materialize

_WORD_PATTERN = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")
_ITEM_SKETCH_SCHEMA = (
    "item binary, value long, item_level int, width int, "
    "n_absent long, bin_load double, min_hits int"
)
_DOC_SKETCH_SCHEMA = "key binary, value long, doc_level int, size_class int"
# Bloom filter size in 64-bit words. Tasks use the filter to skip hashes that occur in no item.
_BLOOM_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class ContainmentRule:
    """Match an item if a document has at least ``threshold`` of its distinct shingles.

    Shingles are ``width`` words long. The false negative rate for a pair exactly at the threshold
    is at most about ``miss_rate``.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def min_shared(self, item_size: int) -> int:
        return max(1, math.ceil(self.threshold * item_size - 1e-9))

    def tuning(self, item_size: int) -> tuple[float, int]:
        """Return a pair's maximum load (mean shingles per bin) and minimum number of matching bins.

        A bin matches if its minimum hash is shared by both texts. Requiring several matches stops
        a common phrase in an item from making every document a candidate.
        """
        min_overlap = self.min_shared(item_size)
        min_hits = max(1, int(math.log2(min_overlap)) - 1)
        loads = np.geomspace(1e-7, 1e3, 400)
        hit_probs = -np.expm1(-loads) / loads
        miss_probs = sum(
            float(math.comb(min_overlap, hits))
            * hit_probs**hits
            * (1 - hit_probs) ** (min_overlap - hits)
            for hits in range(min_hits)
        )
        return (
            float(loads[miss_probs <= self.miss_rate].max(initial=loads[0])),
            min_hits,
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Add a ``matches`` array of ``(item_id, containment)`` and a ``contaminated`` flag.

    The benchmark has ``item_id`` and ``text``. Words are lower-cased runs of letters and digits.
    An item shorter than the shingle width is a single shingle, and one without words never matches.
    Containment is computed exactly, so there are no false positives.

    Null or empty text is never flagged. Matching uses only a document's text, so ids may be null or
    duplicated. Duplicate items are listed once. An empty benchmark flags nothing, and empty input
    produces empty output.
    """
    matched, matches_col = _with_matches(docs, benchmark, rule)
    result = F.struct(
        F.col(matches_col).alias("matches"),
        (F.size(matches_col) > 0).alias("contaminated"),
    )
    return with_struct_fields(matched, result).drop(matches_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    matched, matches_col = _with_matches(docs, benchmark, rule)
    return matched.filter(F.size(matches_col) == 0).drop(matches_col)


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> tuple[DataFrame, str]:
    joined, lookup_col = join_lookup_table(
        docs, content_hash(text_or_empty()), _find_candidates(docs, benchmark, rule)
    )
    items = F.col(lookup_col)["items"]
    matches_col = unique_column_name(joined, "verified")
    containment_udf = text_udf(
        partial(_compute_containment, rule=rule), "array<double>"
    )
    scored = joined.withColumn(
        matches_col,
        containment_udf(F.when(items.isNotNull(), F.col("text")), items["text"]),
    )
    pairs = F.arrays_zip(
        F.coalesce(items["item_id"], F.array()).alias("item_id"),
        F.col(matches_col).alias("containment"),
    )
    matches = F.filter(pairs, lambda pair: pair["containment"].isNotNull())
    return (
        scored.withColumn(matches_col, F.sort_array(matches)).drop(lookup_col),
        matches_col,
    )


def _find_candidates(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return a materialized table of candidate ``items`` for each content hash ``key``."""
    key = content_hash(text_or_empty())
    with workspace(docs.sparkSession) as materialize_temp:
        items = materialize_temp(
            benchmark.select(key.alias("item"), "item_id", "text").distinct()
        )
        texts = items.select("item", "text").distinct()
        index = materialize_temp(
            texts.mapInArrow(partial(_sketch_items, rule=rule), _ITEM_SKETCH_SCHEMA)
        )
        loads = dict(index.groupBy("width").agg(F.min("bin_load")).collect())
        sketch = partial(_sketch_docs, loads=loads, bitmap=_build_bloom_filter(index))
        probes = materialize_temp(
            docs.select(key.alias("key"), "text").mapInArrow(sketch, _DOC_SKETCH_SCHEMA)
        )

        max_union_size = F.pow(2, "size_class") + F.col("n_absent")
        level = F.greatest(F.ceil(F.log2(max_union_size / F.col("bin_load"))), F.lit(0))
        hits = probes.join(index, "value").filter(
            F.greatest("doc_level", "item_level") <= level
        )
        pairs = (
            hits.groupBy("key", "item", "min_hits").count().filter("count >= min_hits")
        )
        items_by_key = materialize_temp(pairs).join(items, "item").groupBy("key")
        return materialize(
            items_by_key.agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
        )


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash Bloom filter to prune non-matching probes before the join."""
    word_index = F.pmod(F.shiftright("value", 6), F.lit(_BLOOM_FILTER_WORDS)).alias(
        "word"
    )
    bits = F.bit_or(F.expr("shiftleft(1L, int(value & 63))")).alias("bits")
    rows = index.groupBy(word_index).agg(bits).toArrow()
    bitmap = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap


def nested_minhashes(hashes: Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hash count, the distinct hashes, and their levels.

    The level-``n`` signature bins hashes by their first ``n`` bits. A hash's level is the first at
    which its prefix differs from the next smaller hash; from then on it is the minimum of its bin.
    """
    hash_sets = hashes.sets()
    sizes = np.array([len(hash_set) for hash_set in hash_sets])
    values = np.concatenate(hash_sets)
    levels = 65 - np.frexp((values ^ np.roll(values, 1)).astype(np.float64))[1]
    levels[sizes_to_offsets(sizes)[:-1][sizes > 0]] = 0
    return sizes, values.view(np.int64), levels


def _words(texts: pa.Array) -> Hashes:
    return hash_words(pc.utf8_lower(texts), ALPHANUMERIC)


def _sketch_items(
    batches: Iterator[pa.RecordBatch], rule: ContainmentRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["text"]):
            words = _words(batch["text"][chunk])
            sizes, values, levels = nested_minhashes(shingles(words, rule.width))
            unique_sizes, inverse = np.unique(sizes, return_inverse=True)
            lsh_params = [
                (n - rule.min_shared(n), *rule.tuning(n)) for n in unique_sizes.tolist()
            ]
            item_indices = parent_indices(sizes)
            n_absent, bin_load, min_hits = np.array(lsh_params)[inverse[item_indices]].T
            yield pa.record_batch(
                {
                    "item": batch["item"][chunk].take(item_indices),
                    "value": values,
                    "item_level": levels,
                    "width": np.minimum(words.sizes, rule.width).astype(np.int32)[
                        item_indices
                    ],
                    "n_absent": n_absent.astype(np.int64),
                    "bin_load": bin_load,
                    "min_hits": min_hits.astype(np.int32),
                }
            )


def _sketch_docs(
    batches: Iterator[pa.RecordBatch], loads: dict[int, float], bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield, per shingle width, the longest signature that any item needs for a size partition."""
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["text"]):
            words = _words(batch["text"][chunk])
            for width, load in loads.items():
                sizes, values, levels = nested_minhashes(shingles(words, width))
                doc_indices = parent_indices(sizes)
                size_class = np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int32)[
                    doc_indices
                ]
                max_level = np.maximum(size_class + math.ceil(-math.log2(load)) + 1, 0)
                bloom_hits = (
                    bitmap[(values >> 6) % _BLOOM_FILTER_WORDS] >> (values & 63)
                ) & 1
                probe_indices = np.flatnonzero((levels <= max_level) & (bloom_hits > 0))
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk].take(doc_indices[probe_indices]),
                        "value": values[probe_indices],
                        "doc_level": levels[probe_indices],
                        "size_class": size_class[probe_indices],
                    }
                )


def _compute_containment(
    texts: pa.Array, candidates: pa.Array, rule: ContainmentRule
) -> pa.Array:
    """Return the fraction of each candidate's shingles in its text, or null below the threshold."""

    def build_shingle_set(words: list[str], width: int) -> set[tuple[str, ...]]:
        return set(zip(*(words[shift:] for shift in range(width))))

    results = []
    for text, items in zip(pc.utf8_lower(texts).to_pylist(), candidates):
        words, shingles_by_width, scores = _WORD_PATTERN.findall(text or ""), {}, []
        for item in pc.utf8_lower(items.values).to_pylist() if items.is_valid else ():
            item_words = _WORD_PATTERN.findall(item)
            width = min(rule.width, len(item_words))
            if width not in shingles_by_width:
                shingles_by_width[width] = build_shingle_set(words, width)
            item_shingles = build_shingle_set(item_words, width)
            overlap = len(item_shingles & shingles_by_width[width])
            scores.append(
                overlap / len(item_shingles)
                if overlap >= rule.min_shared(len(item_shingles))
                else None
            )
        results.append(scores)
    return pa.array(results, pa.list_(pa.float64()))
