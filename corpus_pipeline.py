"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the input table directory. Every
stage except the last preserves the document schema, including any extra columns.

Null or empty text is never treated as toxic, duplicate or contaminated, so it passes through and is
packed as a single end-of-document id. Duplicate rows that contain words are deduplicated. Nulls in
other columns are preserved, long texts are not truncated, and empty input produces no chunks.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.llm.decontamination import drop_contaminated
from starsift.llm.near_duplicates import drop_near_duplicates
from starsift.llm.packing import pack_chunks
from starsift.llm.pii import fit_pii_tagger, redact_pii
from starsift.llm.pii_examples import generate_synthetic_examples
from starsift.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_documents,
    train_toxicity_model,
)
from starsift.llm.toxicity import drop_toxic
from starsift.sources.filesystem import join
from starsift.sources.scratch import create_scratch_folder
from starsift.sources.tables import read_table, repartition_if_small
from starsift.sources.versions import VersionedFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose 5-word shingles have a Jaccard similarity of at least 0.8."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changed."""
    return redact_pii(
        docs,
        fit_pii_tagger(generate_synthetic_examples(spark)),
        length_column="n_chars",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and its position in a packed sequence."""
    packed_df = pack_chunks(tokenize_documents(docs), SEQUENCE_TOKENS)
    return packed_df.select(
        *(name for name in packed_df.columns if name != "ids"), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet.

    A rerun with the same ``output_dir`` resumes after the last completed stage.
    """
    root = output_dir or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = VersionedFolder(spark, join(root, name))
        if stage_output.find_latest() is None:
            with stage_output.publish() as version_dir:
                stage(spark, repartition_if_small(docs), sf_dir).write.parquet(
                    join(version_dir, "rows")
                )
        docs = spark.read.parquet(join(stage_output.latest(), "rows"))
    return docs
