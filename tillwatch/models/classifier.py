"""Train, save and apply a classifier on an array of categorical features (``traits``)."""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    lit,
    transform,
    xxhash64,
)

from tillwatch.functions.columns import clamp, alias_columns
from tillwatch.functions.text import distinct_words, normalize_message
from tillwatch.sources.scratch import materialize

_HASH_BUCKETS = 1 << 14
_DECIMALS = 6


def hash_feature(name: str, *values: Column) -> Column:
    """Hash a categorical feature's name and values. Multiple values form an interaction feature."""
    return xxhash64(lit(name), *values, *map(isnull, values))


def hash_word_features(message: Column) -> Column:
    """Hash each distinct word in the full message, ignoring case. Null gives an empty array."""
    words = distinct_words(normalize_message(coalesce(message, lit(""))))
    return transform(words, lambda word: xxhash64(word))


def logistic_regression(penalty: float) -> LogisticRegression:
    """Build an L2-regularized estimator without standardization, so rare features shrink most."""
    return LogisticRegression(
        regParam=penalty, standardization=False, weightCol="weight", maxIter=25
    )


def train(
    examples: DataFrame, estimator: Estimator, num_classes: int, model_dir: str
) -> None:
    """Fit ``estimator`` on ``traits`` and an integer ``label``, and save it to a new directory.

    Duplicate examples are aggregated into one row with a ``weight``, so the cost per iteration does
    not grow with the log. One featureless example is added per class so that no class is missing.
    """
    labelled = examples.filter(col("label").isNotNull())
    weighted_examples = labelled.groupBy("traits", "label").agg(
        count("*").alias("weight")
    )
    pseudo_examples = examples.sparkSession.range(num_classes, numPartitions=1).select(
        *alias_columns(
            traits=array().cast("array<bigint>"), label=col("id"), weight=lit(1)
        )
    )
    train_df = materialize(
        weighted_examples.sortWithinPartitions("traits", "label").unionByName(
            pseudo_examples
        )
    )
    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    Pipeline(stages=[encoder, estimator]).fit(train_df).save(model_dir)


def predict_class(df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
    """Replace ``traits`` with the saved model's predicted label."""
    return _apply_model(df, model_dir, col("prediction").cast("int").alias(output_col))


def predict_probability(df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
    """Replace ``traits`` with the saved model's probability of label 1, strictly between 0 and 1.

    Rounding removes floating-point noise caused by varying summation order during training.
    """
    probability = F.round(vector_to_array(col("probability"))[1], _DECIMALS)
    epsilon = 10.0**-_DECIMALS
    clamped = clamp(probability, lit(epsilon), lit(1 - epsilon))
    return _apply_model(df, model_dir, clamped.alias(output_col))


def _apply_model(df: DataFrame, model_dir: str, prediction: Column) -> DataFrame:
    scored = PipelineModel.load(model_dir).transform(df)
    return scored.select(*df.drop("traits").columns, prediction)
