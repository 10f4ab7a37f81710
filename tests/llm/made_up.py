"""Synthetic text and tables for the tests."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.sources.tables import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key match table_key record identity copy verified start data piece rank lane draw row "
    "words blocks label vertex tokens leaves tile is_query Score a.b"
).split()


def random_word(rng: Random) -> str:
    return "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(2, 8)))


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(random_word(rng) for _ in range(n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_word(rng)
    return " ".join(words)


def table(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    df = create_local_dataframe(spark, rows, ddl).repartition(3)
    extra_cols = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, list(rows), "doc_id long, text string")


def assert_extra_columns_preserved(
    result: DataFrame, replaced: Sequence[str] = ()
) -> None:
    preserved_cols = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert [
        (name, dtype) for name, dtype in result.dtypes if name in preserved_cols
    ] == [(name, "string") for name in preserved_cols]
    assert len({name.lower() for name in result.columns}) == len(result.columns)
