"""Queries that train models on earlier data and score the remaining data."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import scoring
from tillwatch.models import message_families, rate_forecast, unusual_orders
from tillwatch.plans.dates import PREDICT_ATTEMPTS_FROM, PREDICT_FROM
from tillwatch.plans.funnels import daily_funnel_rates
from tillwatch.sources.schemas import GATEWAY_REPORT
from tillwatch.sources.scratch import new_scratch_path
from tillwatch.sources.tables import read_shop, read_table


def attempt_success_model(
    spark: SparkSession, data_dir: str, split: dt.date = PREDICT_ATTEMPTS_FROM
) -> DataFrame:
    """Return each recent attempt's predicted success probability and actual outcome."""
    return scoring.score_attempts(
        spark, data_dir, new_scratch_path(spark, "model"), split
    )


def dunning_recovery_model(
    spark: SparkSession, data_dir: str, split: dt.date = PREDICT_FROM
) -> DataFrame:
    """Predict each recently failed subscription order's probability of paying within two weeks."""
    return scoring.score_dunning(
        spark, data_dir, new_scratch_path(spark, "model"), split
    )


def decline_cause_classifier(
    spark: SparkSession, data_dir: str, split: dt.date = PREDICT_FROM
) -> DataFrame:
    """Predict the cause of each decline with a classifier trained on analyst labels."""
    return scoring.score_declines(
        spark, data_dir, new_scratch_path(spark, "model"), split
    )


def red_day_causes(
    spark: SparkSession, data_dir: str, split: dt.date = PREDICT_FROM
) -> DataFrame:
    """Attribute each red day's losses to issuer declines, fraud rules and processor errors."""
    return scoring.explain_red_days(
        spark, data_dir, new_scratch_path(spark, "causes"), split
    )


def funnel_rate_forecast(
    spark: SparkSession, data_dir: str, split: dt.date = PREDICT_FROM
) -> DataFrame:
    """Forecast the rate and its prediction interval for each recent day, funnel and method."""
    return rate_forecast.funnel_rate_forecast(
        daily_funnel_rates(spark, data_dir), split
    )


def decline_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar decline messages and report when each was first seen."""
    return message_families.decline_message_clusters(
        read_table(spark, data_dir, GATEWAY_REPORT)
    )


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and explain each order's anomaly score from its attempts, amounts and methods."""
    return unusual_orders.unusual_order_scores(read_shop(spark, data_dir))
