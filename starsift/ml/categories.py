"""String indexing and one-hot encoding of categorical columns.

A column's k values are indexed from 0 by descending frequency, with ties broken by code point order.
Null and unseen values get index k. Matching is exact, and the empty string is a valid category.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.ordering import with_running_totals
from starsift.sources.tables import create_local_dataframe

CATEGORICAL_COLUMNS = ("product_category", "vine", "verified_purchase")

# Maps each column name to its category values, in index order.
Categories = Mapping[str, Sequence[str]]


def value_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(column_name, value, n_rows)`` for all ``columns`` in one scan, including nulls."""
    pairs = [
        F.struct(
            F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")
        )
        for name in columns
    ]
    return (
        df.select(*group_by, F.inline(F.array(*pairs)))
        .groupBy(*group_by, "column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def build_category_index(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Build the category index table at any cardinality. Every column gets a row for null."""
    nulls_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    counts_df = (
        value_counts(df, columns)
        .unionByName(nulls_df, allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(F.zeroifnull(F.sum("n_rows")).alias("n_rows"), F.lit(1).alias("place"))
    )
    order_by = [F.col("value").isNull(), F.desc("n_rows"), "value"]
    return with_running_totals(counts_df, ["column_name"], order_by, ["place"]).select(
        "column_name",
        (F.col("place_through") - 1).cast("int").alias("category_index"),
        "value",
        "n_rows",
    )


def with_category_indexes(df: DataFrame, categories: Categories) -> DataFrame:
    """Add the category index of each categorical column as ``<column>_index``."""
    for name, values in categories.items():
        index_col = f"{name}_index"
        indexer = StringIndexerModel.from_labels(
            list(values), name, index_col, handleInvalid="keep"
        )
        # Store only the cardinality in the metadata: MLlib would use the values as feature names,
        # and it rejects empty names.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(values) + 1}}
        df = indexer.transform(df.drop(index_col)).withMetadata(index_col, metadata)
    return df


def with_one_hot_vectors(df: DataFrame, categories: Categories) -> DataFrame:
    """Add ``<column>_index`` and ``<column>_vector``, a one-hot vector of size k + 1."""
    if not categories:
        return df
    indexed_df = with_category_indexes(df, categories).drop(
        *[f"{name}_vector" for name in categories]
    )
    encoder = OneHotEncoder(
        inputCols=[f"{name}_index" for name in categories],
        outputCols=[f"{name}_vector" for name in categories],
        dropLast=False,
    )
    # Vector sizes come from the metadata, so this fit does not scan the data.
    return encoder.fit(indexed_df).transform(indexed_df)
