"""Sampling, train/test splitting and cross-validation fold assignment, all without a shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions import draws


def sample_rows(
    df: DataFrame,
    fraction: float = draws.SAMPLE_FRACTION,
    seed: int = draws.SEED,
    key: str | None = None,
) -> DataFrame:
    """Sample rows without replacement, keeping each with probability ``fraction``.

    Without a key, rows are sampled independently and the result is reproducible for the same files
    and settings. With a key, rows that share it are sampled together, regardless of partitioning.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the sampling fraction must lie from 0 to 1, not {fraction}")
    if fraction == 1:
        return df
    if key is None:
        return df.sample(fraction=float(fraction), seed=seed)
    return df.filter(draws.in_sample(F.col(key), fraction, seed))


@dataclass(frozen=True)
class SplitConfig:
    """Settings for the train/test split and the cross-validation folds of the training set.

    Rows with the same key stay together, so a duplicate review can't leak into the test set.
    """

    key: str = "review_id"
    train_share: float = draws.TRAIN_FRACTION
    folds: int = draws.NUM_FOLDS
    seed: int = draws.SEED

    def __post_init__(self) -> None:
        if not 0 < self.train_share <= 1:
            raise ValueError(
                f"train_share must be above 0 and at most 1, not {self.train_share}"
            )
        if self.folds < 2:
            raise ValueError(
                f"cross-validation needs at least 2 folds, not {self.folds}"
            )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``split`` and ``fold`` columns. ``fold`` is null for test rows."""
        key = F.col(self.key)
        fold = F.when(
            F.col("split") == draws.TRAIN, draws.assign_fold(key, self.folds, self.seed)
        )
        split = draws.assign_split(key, self.train_share, self.seed)
        return df.withColumn("split", split).withColumn("fold", fold)
