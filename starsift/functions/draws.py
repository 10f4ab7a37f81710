"""Deterministic sampling and splitting based on a hash of the key.

Spark's seeded ``sample`` and ``randomSplit`` select different rows when files or partitions change.
Hash-based assignments are stable as a table grows and across task retries, keep rows with the same
key together, and can be reproduced by any engine that supports MD5.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
SAMPLE_FRACTION = 0.1
TRAIN_FRACTION = 0.7
NUM_FOLDS = 3

TRAIN = "train"
TEST = "test"


def hash_uniform(key: Column, salt: str, seed: int = SEED) -> Column:
    """Hash a key uniformly to [0, 1) using the first 32 MD5 bits of ``<seed>:<salt>:<key>``.

    Different salts produce independent values. A null key is treated as the empty string.
    """
    salted_key = F.concat(
        F.lit(f"{seed}:{salt}:"), F.coalesce(key.cast("string"), F.lit(""))
    )
    return F.conv(F.substring(F.md5(salted_key), 1, 8), 16, 10).cast("long") / float(
        2**32
    )


def in_sample(
    key: Column, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> Column:
    """Check whether the key is sampled. A smaller sample is a subset of every larger one."""
    return hash_uniform(key, "sample", seed) < fraction


def assign_split(
    key: Column, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign the key to the ``train`` or ``test`` split."""
    return F.when(hash_uniform(key, "split", seed) < train_fraction, TRAIN).otherwise(
        TEST
    )


def assign_fold(key: Column, num_folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """Assign the key to a zero-based cross-validation fold."""
    return F.floor(hash_uniform(key, "fold", seed) * num_folds).cast("int")
