"""Export a classifier as a ``PipelineModel`` of built-in MLlib stages.

Any Spark application can load it to score raw reviews, in batch or streaming mode, from any Spark
language API and without this package.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import SparkSession

from starsift.functions.columns import quote_identifier
from starsift.ml.features import FeatureSpec
from starsift.ml.model import LinearModel
from starsift.operators.cleaning import WORD_COUNT
from starsift.operators.tokens import TEXT_COLUMN, term_hasher, word_tokenizer
from starsift.schema import REVIEW_SCHEMA
from starsift.sources.filesystem import require_path_absent
from starsift.sources.tables import create_local_dataframe

# SQL equivalent of ``prepare_scoring_data``, so that it can be saved with the other stages.
_SCORING_ROWS_SQL = rf"""
    SELECT *, regexp_replace(review_body, r'[^\x00-\x7F]', '') AS {TEXT_COLUMN},
        size(split(review_body, ' ')) AS {WORD_COUNT}
    FROM __THIS__ WHERE review_body IS NOT NULL"""


def export_model(spark: SparkSession, model: LinearModel, output_dir: str) -> None:
    """Save the model for ``PipelineModel.load``. Fail if the output path already exists."""
    require_path_absent(spark, output_dir)
    to_pipeline_model(spark, model).save(output_dir)


def to_pipeline_model(spark: SparkSession, model: LinearModel) -> PipelineModel:
    """Build a pipeline that encodes raw reviews as ``features`` and reproduces the model's scores.

    The pipeline drops reviews with a null body and adds MLlib's standard ``rawPrediction``,
    ``probability`` and ``prediction`` columns.
    """
    space, spec = model.space, model.space.spec
    idf = Vectors.dense(space.idf)
    stages = [
        SQLTransformer(statement=_SCORING_ROWS_SQL),
        _build_input_stage(spec),
        word_tokenizer().setInputCol(f"{spec.text}_input"),
        term_hasher(spec.num_buckets),
        ElementwiseProduct(scalingVec=idf, inputCol="term_counts", outputCol="tf_idf"),
    ]
    for name, values in space.categories.items():
        labels = [f"={value}" for value in values]
        index_col = f"{name}_index"
        stages += [
            StringIndexerModel.from_labels(
                labels, f"{name}_input", index_col, handleInvalid="keep"
            ),
            OneHotEncoder(
                inputCol=index_col, outputCol=f"{name}_vector", dropLast=False
            ),
        ]
    one_hot_cols = [f"{name}_vector" for name in space.categories]
    numeric_cols = [f"{name}_input" for name in spec.numeric]
    stages += [
        VectorAssembler(
            inputCols=[*one_hot_cols, *numeric_cols, "tf_idf"], outputCol="features"
        ),
        _build_classifier_stage(model),
    ]
    # Only the encoders still need fitting, and they get their vector sizes from the schema alone.
    return Pipeline(stages=stages).fit(
        create_local_dataframe(spark, [], REVIEW_SCHEMA.toDDL())
    )


def _build_input_stage(spec: FeatureSpec) -> SQLTransformer:
    """Build a stage that adds a sanitized ``<column>_input`` for each input column.

    MLlib fails on null text, null numeric values and empty category names.
    """
    templates = {
        spec.text: "coalesce({}, '')",
        **dict.fromkeys(spec.categorical, "concat('=', CAST({} AS STRING))"),
        **dict.fromkeys(spec.numeric, "nanvl(zeroifnull(CAST({} AS DOUBLE)), 0)"),
    }
    select_exprs = [
        f"{template.format(quote_identifier(name))} AS {quote_identifier(f'{name}_input')}"
        for name, template in templates.items()
    ]
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
    )


def _build_classifier_stage(model: LinearModel) -> LogisticRegressionModel:
    """Build the classifier with the JVM constructor, as PySpark cannot create one from weights."""
    java_model = LogisticRegressionModel._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        "sentiment_classifier",
        Vectors.dense(model.weights),
        float(model.intercept),
    )
    return LogisticRegressionModel(java_model)
