"""Classify each decline's cause as issuer, fraud rule or processor, using analyst labels."""

import datetime as dt

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
)

from tillwatch.models import classifier
from tillwatch.operators.enrich import is_decline

CAUSES = ["issuer", "fraud_rule", "processor"]


def reviewed_declines(gateway: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each token's first decline with the ``reviewed_cause`` of its latest valid review."""
    first_declines = (
        gateway.filter(is_decline() & col("token").isNotNull())
        .groupBy("token")
        .agg(F.min(struct("loaded_at", isnull("message"), "message")).alias("first"))
        .select("token", "first.loaded_at", "first.message")
    )
    latest_reviews = (
        reviews.filter(col("cause").isin(CAUSES))
        .groupBy("token")
        .agg(max_by("cause", "review_id").alias("reviewed_cause"))
    )
    return first_declines.join(latest_reviews, "token", "left")


def train(declines: DataFrame, split: dt.date, model_dir: str) -> None:
    """Train and save bag-of-words naive Bayes on ``reviewed_declines`` loaded before ``split``."""
    label = array_position(lit(CAUSES), col("reviewed_cause")) - 1
    examples = (
        _featurize_declines(declines, split)
        .filter(~col("held_out"))
        .withColumn("label", label)
    )
    # Keep smoothing small: it applies to every hash bucket, and most buckets are unused.
    estimator = NaiveBayes(smoothing=0.01, weightCol="weight")
    classifier.train(examples, estimator, len(CAUSES), model_dir)


def score(declines: DataFrame, split: dt.date, model_dir: str) -> DataFrame:
    """Return ``predicted_cause`` for all ``reviewed_declines``; ``held_out`` marks the test set."""
    predictions = classifier.predict_class(
        _featurize_declines(declines, split), model_dir, "predicted_cause"
    )
    return predictions.withColumn(
        "predicted_cause", lit(CAUSES)[col("predicted_cause")]
    )


def _featurize_declines(declines: DataFrame, split: dt.date) -> DataFrame:
    held_out = (to_date("loaded_at") >= split).alias("held_out")
    word_features = classifier.hash_word_features(col("message")).alias("traits")
    return declines.select("token", held_out, "reviewed_cause", word_features)
