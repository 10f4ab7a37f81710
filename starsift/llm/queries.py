"""Jobs that run the operators with production settings on a directory of Parquet tables.

The directory contains whichever of these tables a job needs, stored as ``<name>.parquet``:

- ``documents``: ``doc_id`` and ``text``
- ``labels``: ``doc_id`` and ``toxic``, for a subset of the documents
- ``benchmark``: ``item_id`` and ``text`` of test items that must be excluded from training
- ``embeddings``: ``vec_id`` and ``embedding``
- ``pages``: ``page_id``, ``url`` and ``html``

Results contain counts and digests instead of raw text, so that runs can be audited and compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.chosen_path import ChosenPath
from starsift.llm.decontamination import find_contamination
from starsift.llm.licenses import default_templates, scan_licenses
from starsift.llm.near_duplicates import group_near_duplicates
from starsift.llm.neighbours import nearest_neighbours
from starsift.llm.packing import pack_chunks
from starsift.llm.pii import find_pii, fit_pii_tagger, count_pattern_matches
from starsift.llm.pii_examples import generate_synthetic_examples
from starsift.llm.repeats import remove_duplicate_substrings
from starsift.llm.tokenizing import SHORT_ID_TYPE, tokenize_and_chunk
from starsift.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starsift.llm.warc import read_warc, write_warc
from starsift.sources.filesystem import join
from starsift.sources.scratch import create_scratch_folder
from starsift.sources.tables import read_table, repartition_if_small

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Flag the 20% of ids whose labels are excluded from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_documents(spark, data_dir), labels)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize into chunks of 16-bit ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_and_chunk(
        docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, SHORT_ID_TYPE
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and summarize the result for each document."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), window=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's placement."""
    chunks = tokenize_documents(read_documents(spark, data_dir))
    return pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the held-out labels."""
    scored = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and report the spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    tagged = find_pii(
        read_documents(spark, data_dir),
        fit_pii_tagger(generate_synthetic_examples(spark)),
    )
    return tagged.select(
        "doc_id",
        *count_pattern_matches(F.col("spans")),
        F.sha2(format_spans(F.filter("spans", lambda s: s["by_pattern"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's 5-word shingles."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("containment"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or whose notice it contains."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(
        read_documents(spark, data_dir), default_templates(spark)
    ).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").cast("long").alias("first_word"),
        F.array_max("mentions.word").cast("long").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingles have a Jaccard similarity of at least 0.8."""
    grouped = group_near_duplicates(
        read_documents(spark, data_dir), ChosenPath(width=4)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full table for the five nearest neighbours of every 50th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files (to a scratch directory by default) and read them back."""
    output_dir = output_dir or join(create_scratch_folder(spark), "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return read_warc(spark, output_dir).select(*columns)


ARCHIVED_PAGES_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(strlen(payload) >= 1000 AND page_id < last, 'revisit', 'response') AS record_type,
        if(record_type = 'revisit', last, NULL) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS last
        FROM pages)"""
