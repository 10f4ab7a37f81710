"""Train a separate classifier per group, such as a product category, in one distributed fit.

Fitting a group in a single task fails for large groups, and fitting groups one at a time takes a
series of jobs for each. Instead, each group gets its own block of features in one wide vector.
The blocks are disjoint, so the joint objective is the sum of the per-group objectives, and
minimising it fits every group's model.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import islice

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starsift.functions.columns import array_literal
from starsift.functions.draws import TEST, TRAIN
from starsift.functions.vectors import (
    active_entries,
    active_indices,
    active_values,
    vector_sum,
)
from starsift.ml.categories import with_category_indexes
from starsift.ml.experiment import prepare_examples
from starsift.ml.features import (
    FeatureSpace,
    fit_categories,
    numeric_input,
    scale_vector,
)
from starsift.ml.model import LinearModel
from starsift.ml.training import (
    DEFAULT_CONFIG,
    RIDGE,
    Penalty,
    TrainingConfig,
    get_effective_params,
    get_iteration_count,
    stored_for_fitting,
)
from starsift.operators.roc import area_under_roc
from starsift.sources.scratch import materialize, create_scratch_folder
from starsift.sources.tables import collect_bounded, create_local_dataframe

# Maximum width of the joint vector. Groups beyond it are fitted in later batches.
MAX_FEATURES_PER_FIT = 2_000_000
# Each block's intercept is the weight of a feature with this value, so it is barely penalised.
_INTERCEPT_VALUE = 1e6
# MLlib can't centre features per block, so a joint fit needs more iterations than a standalone fit.
_ITERATION_FACTOR = 5


def fit_per_group(
    df: DataFrame,
    group_col: str,
    penalty: Penalty = RIDGE,
    config: TrainingConfig = DEFAULT_CONFIG,
    on_model: Callable[[str | None, LinearModel], None] | None = None,
    max_features_per_fit: int = MAX_FEATURES_PER_FIT,
) -> DataFrame:
    """Fit a model on each group's training split and evaluate it on the group's test split.

    ``group_col`` is a string column; null is treated as its own group. Returns one row per group
    with ``n_rows``, ``n_positive``, ``n_train``, ``n_test`` and ``test_auc``. The AUC is null if
    a class is missing from either of the group's splits.

    Only one batch of models is held in memory at a time. To keep or save them, pass the
    ``on_model`` callback, which receives the name and model of every group whose training split
    contains both classes.
    """
    categorical_cols = tuple(
        name for name in config.features.categorical if name != group_col
    )
    spec = replace(config.features, categorical=categorical_cols)
    with prepare_examples(
        df, replace(config, features=spec), keep=[group_col]
    ) as examples:
        group_counts = materialize(_count_group_rows(examples, group_col))

        # Standardising a feature cancels its IDF weight, so raw term counts give the same models.
        train_df = examples.filter(F.col("split") == TRAIN)
        categories = fit_categories(train_df, spec) if categorical_cols else {}
        space = FeatureSpace(spec, categories, np.ones(spec.num_buckets))

        pending = (
            group_counts.filter("can_fit")
            .select(group_col, "n_train")
            .toLocalIterator()
        )
        batch_size = max(1, max_features_per_fit // (space.width + 1))
        folder = create_scratch_folder(df.sparkSession)
        while train_sizes := list(islice(pending, batch_size)):
            problem = _JointProblem(examples, space, group_col, train_sizes)
            models = problem.solve(penalty, config)
            auc_df = area_under_roc(problem.test_margins(models), [group_col], "margin")
            auc_df = auc_df.select(group_col, "auc").toDF("_group", "test_auc")
            auc_df.write.parquet(folder, mode="append")
            if on_model:
                for name, model in models.items():
                    on_model(name, model)

    auc_df = df.sparkSession.read.schema("_group string, test_auc double").parquet(
        folder
    )
    metrics_df = group_counts.join(
        auc_df, F.col(group_col).eqNullSafe(F.col("_group")), "left"
    )
    return metrics_df.drop("_group", "can_fit")


def _count_group_rows(examples: DataFrame, group_col: str) -> DataFrame:
    is_train = F.col("split") == TRAIN
    is_positive = F.col("label") == 1
    return examples.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_positive).alias("n_positive"),
        F.count_if(is_train).alias("n_train"),
        F.count_if(~is_train).alias("n_test"),
        (F.bool_or(is_train & is_positive) & F.bool_or(is_train & ~is_positive)).alias(
            "can_fit"
        ),
    )


class _JointProblem:
    """A joint fit over several groups, with each row's features offset into its group's block.

    Arrays have one row per group, and one column per feature plus one for the intercept.
    For each categorical column, 1 is subtracted from the indicator of its most frequent value.
    This only shifts the intercept, but keeps the indicator from being nearly collinear with it,
    which would slow convergence.
    """

    def __init__(
        self,
        examples: DataFrame,
        space: FeatureSpace,
        group_col: str,
        train_sizes: Sequence[tuple[str | None, int]],
    ):
        self._space, self._group = space, group_col
        self._names = [name for name, _ in train_sizes]
        self._sizes = np.array([size for _, size in train_sizes])
        self._shape = (len(self._names), space.width + 1)
        self._lowered = [space.blocks[column].start for column in space.categories]
        self._rows = self._move_into_blocks(examples)
        self._train = self._rows.filter(F.col("split") == TRAIN)

    def solve(
        self, penalty: Penalty, config: TrainingConfig
    ) -> dict[str | None, LinearModel]:
        """Run the joint fit and return each group's model.

        Rows are weighted by the inverse of their group's size, so the loss is the average of the
        per-group mean losses. The penalty is divided by the number of groups to match.
        """
        nonzero_counts, scales = self._slot_scales()
        # MLlib can't fit a constant feature, so a single group uses the built-in intercept instead.
        is_single_group = len(self._names) == 1
        scales[:, -1] = 0.0 if is_single_group else _INTERCEPT_VALUE
        n_rows = int(self._sizes.sum())
        row_weight = array_literal((1 / self._sizes).tolist(), "double")[F.col("block")]
        scaled_df = scale_vector(self._train, "joint", scales.ravel(), "features")
        weighted_df = scaled_df.select("label", "features", row_weight.alias("weight"))

        joint_penalty = replace(penalty, reg_param=penalty.reg_param / len(self._names))
        estimator = config.estimator(joint_penalty, n_rows).setWeightCol("weight")
        estimator.setStandardization(False).setFitIntercept(is_single_group)
        estimator.setMaxIter(_ITERATION_FACTOR * config.max_iterations)
        with stored_for_fitting(weighted_df, n_rows) as train_df:
            fitted = estimator.fit(train_df)
        weights = fitted.coefficients.toArray().reshape(self._shape) * scales

        weights[:, -1] += fitted.intercept - weights[:, self._lowered].sum(axis=1)
        nonzero_counts[:, self._lowered] = (
            self._sizes[:, None] - nonzero_counts[:, self._lowered]
        )
        # Treat category values that occur only in other groups as unseen.
        for column in self._space.categories:
            block = self._space.blocks[column]
            unseen = weights[:, block][:, -1:]
            weights[:, block] = np.where(
                nonzero_counts[:, block] > 0, weights[:, block], unseen
            )
        # Record the parameters that would produce each model in a standalone fit.
        standalone_estimator = config.estimator(penalty, n_rows).setMaxIter(
            estimator.getMaxIter()
        )
        params = get_effective_params(standalone_estimator)
        iterations = get_iteration_count(fitted)
        return {
            name: LinearModel(
                self._space, coefs[:-1], float(coefs[-1]), params, True, iterations
            )
            for name, coefs in zip(self._names, weights, strict=True)
        }

    def test_margins(self, models: Mapping[str | None, LinearModel]) -> DataFrame:
        """Compute each test row's margin using its group's model."""
        ordered_models = [models[name] for name in self._names]
        weights = np.array(
            [np.append(model.weights, model.intercept) for model in ordered_models]
        )
        weights[:, -1] += weights[:, self._lowered].sum(axis=1)
        test_df = self._rows.filter(F.col("split") == TEST)
        terms_df = scale_vector(test_df, "joint", weights.ravel(), "terms")
        return terms_df.select(
            self._group, "label", vector_sum(F.col("terms")).alias("margin")
        )

    def _move_into_blocks(self, examples: DataFrame) -> DataFrame:
        n_blocks, width = self._shape
        spark = examples.sparkSession
        blocks = create_local_dataframe(
            spark, enumerate(self._names), "block int, _name string"
        )
        # Safe to broadcast: a batch contains only a few hundred groups.
        batch_df = examples.join(
            F.broadcast(blocks), F.col(self._group).eqNullSafe(F.col("_name"))
        )
        indices, values = self._entries()

        # Spark SQL can't construct a vector, so build the struct that Parquet stores a sparse
        # vector as, and read it back as a vector.
        vector = F.struct(
            F.lit(0).cast("tinyint").alias("type"),
            F.lit(n_blocks * width).alias("size"),
            F.transform(indices, lambda index: index + F.col("block") * width).alias(
                "indices"
            ),
            values.alias("values"),
        )
        indexed_df = with_category_indexes(batch_df, self._space.categories)
        joint_df = indexed_df.select(
            self._group, "block", "split", "label", vector.alias("joint")
        )
        read_schema = StructType(
            [*joint_df.schema.fields[:-1], StructField("joint", VectorUDT())]
        )
        return materialize(joint_df, read_as=read_schema)

    def _entries(self) -> tuple[Column, Column]:
        """Return a row's feature indices within its block, in ascending order, and their values."""
        blocks = self._space.blocks
        indices = []
        values = []
        for column in self._space.categories:
            start = F.lit(blocks[column].start)
            index = F.col(f"{column}_index").cast("int")
            indices.append(
                F.when(index > 0, F.array(start, start + index)).otherwise(F.array())
            )
            values.append(F.when(index > 0, F.lit([-1.0, 1.0])).otherwise(F.array()))
        for column in self._space.spec.numeric:
            indices.append(F.lit([blocks[column].start]))
            values.append(F.array(numeric_input(column)))
        term_counts = F.col("term_counts")
        text_block = blocks["term_counts"]
        buckets = F.transform(
            active_indices(term_counts), lambda bucket: bucket + text_block.start
        )
        return (
            F.concat(*indices, buckets, F.lit([text_block.stop])),
            F.concat(*values, active_values(term_counts), F.lit([1.0])),
        )

    def _slot_scales(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's nonzero training row count and standardisation factor per group."""
        value = F.col("value")
        varies = F.min(value) < F.max(value)
        stats_df = (
            self._train.select(F.inline(active_entries(F.col("joint"))))
            .filter(value != 0)
            .groupBy("slot")
            .agg(
                F.count("*").alias("holding"),
                F.when(varies, F.avg(value)).otherwise(F.min(value)).alias("mean"),
                F.when(varies, F.var_pop(value)).otherwise(0.0).alias("variance"),
            )
        )
        stats = collect_bounded(
            stats_df, int(np.prod(self._shape)), "slots in a joint fit"
        )
        nnz, mean, variance = (np.zeros(self._shape) for _ in range(3))
        for array, name in ((nnz, "holding"), (mean, "mean"), (variance, "variance")):
            array.flat[stats["slot"].to_numpy()] = stats[name].to_numpy()

        # Adjust the variance to include rows where the feature is 0.
        n = self._sizes[:, None]
        stddev = np.sqrt(nnz * (variance + mean**2 * (n - nnz) / n) / (n - 1))
        is_used = stddev > 0
        text_block = self._space.blocks["term_counts"]
        has_idf = (nnz[:, text_block] >= self._space.spec.min_doc_freq) & (
            nnz[:, text_block] < n
        )
        is_used[:, text_block] &= has_idf
        return nnz, np.divide(1.0, stddev, out=np.zeros(self._shape), where=is_used)
