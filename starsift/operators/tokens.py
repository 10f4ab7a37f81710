"""Tokenization and term hashing of cleaned text, using stateless MLlib transformers."""

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF, RegexTokenizer, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_COLUMN = "clean_review_body"
NUM_BUCKETS = 8_192


def word_tokenizer() -> RegexTokenizer:
    """Create the tokenizer used by ``with_word_tokens``."""
    return RegexTokenizer(pattern=r"\w+", gaps=False, outputCol="tokens")


def term_hasher(num_buckets: int = NUM_BUCKETS) -> HashingTF:
    """Create the ``HashingTF`` transformer used by ``with_term_counts``."""
    return HashingTF(
        inputCol="tokens", outputCol="term_counts", numFeatures=num_buckets
    )


def with_word_tokens(rows: DataFrame, text: str = TEXT_COLUMN) -> DataFrame:
    """Add ``tokens``: lowercased sequences of letters, digits and underscores, in text order."""
    return _tokenize(rows, text, word_tokenizer())


def with_whitespace_tokens(rows: DataFrame, text: str = TEXT_COLUMN) -> DataFrame:
    """Add ``tokens``: the lowercased text split on every whitespace character.

    Punctuation stays attached. Empty tokens are kept, except for trailing ones.
    """
    return _tokenize(rows, text, Tokenizer(outputCol="tokens"))


def with_term_counts(rows: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add ``term_counts``: a sparse vector with the number of ``tokens`` per hash bucket."""
    return term_hasher(num_buckets).transform(rows.drop("term_counts"))


def _tokenize(rows: DataFrame, text: str, tokenizer: Transformer) -> DataFrame:
    """Apply the tokenizer, treating null text as empty because MLlib's tokenizers fail on nulls."""
    filled = rows.drop("tokens").withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    return tokenizer.setInputCol("_text").transform(filled).drop("_text")
