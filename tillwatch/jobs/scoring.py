"""Score recent data with a saved model, training one first if there is none for the split date.

Each job stores its models and latest scores in its own directory. Scores are committed with the
name of the model that produced them, so a partially saved model is never used.
"""

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analysis.lost_orders import red_day_causes
from tillwatch.models import attempt_success, decline_causes, dunning
from tillwatch.sources.schemas import DECLINE_REVIEWS, GATEWAY_REPORT
from tillwatch.sources.scratch import materialize
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import read_payments, read_shop, read_table, scan_orders


def score_attempts(
    spark: SparkSession, data_dir: str, output_dir: str, split: dt.date
) -> DataFrame:
    """Predict the success probability of each payment attempt on or after the split date."""
    log, gateway = read_payments(spark, data_dir)
    features = attempt_success.build_attempt_features(
        log, gateway, scan_orders(spark, data_dir)
    )
    job_dir = f"{output_dir}/attempt_success"
    return _score(
        features, attempt_success.train, attempt_success.score, split, job_dir
    )


def score_dunning(
    spark: SparkSession, data_dir: str, output_dir: str, split: dt.date
) -> DataFrame:
    """Predict recovery probability for subscription orders that failed on or after the split date."""
    billings = dunning.failed_billings(read_shop(spark, data_dir))
    return _score(
        billings, dunning.train, dunning.score, split, f"{output_dir}/dunning_recovery"
    )


def score_declines(
    spark: SparkSession, data_dir: str, output_dir: str, split: dt.date
) -> DataFrame:
    """Predict each decline's cause with a model trained on labels from before the split date."""
    gateway = read_table(spark, data_dir, GATEWAY_REPORT)
    declines = decline_causes.reviewed_declines(
        gateway, read_table(spark, data_dir, DECLINE_REVIEWS)
    )
    job_dir = f"{output_dir}/decline_causes"
    return _score(declines, decline_causes.train, decline_causes.score, split, job_dir)


def explain_red_days(
    spark: SparkSession, data_dir: str, output_dir: str, split: dt.date
) -> DataFrame:
    """Score the declines, then break down each red day's drop by the causes of its lost orders."""
    scores = score_declines(spark, data_dir, output_dir, split).select(
        "token", "predicted_cause"
    )
    table = StoredTable(spark, f"{output_dir}/red_day_causes")
    table.replace(
        red_day_causes(read_shop(spark, data_dir), scores, decline_causes.CAUSES), "all"
    )
    return table.read()


def _score(
    df: DataFrame,
    train_fn: Callable[[DataFrame, dt.date, str], None],
    score_fn: Callable[[DataFrame, dt.date, str], DataFrame],
    split: dt.date,
    job_dir: str,
) -> DataFrame:
    scores_table = StoredTable(df.sparkSession, f"{job_dir}/scores")
    model_name = scores_table.last_label() or ""
    if not model_name.startswith(f"model-{split}"):
        model_name = f"model-{split}-{uuid.uuid4().hex[:8]}"
        df = materialize(df)
        train_fn(df, split, f"{job_dir}/{model_name}")
    scores_table.replace(score_fn(df, split, f"{job_dir}/{model_name}"), model_name)
    return scores_table.read()
