"""Queries that run a streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.scratch import new_scratch_path
from tillwatch.streaming import (
    auth_state,
    change_totals,
    gateway_match,
    hourly_success,
    sessions,
    traffic_lights,
    unrecovered_failures,
)


def stream_hourly_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly counts of attempts, successes and fraud failures as transactions arrive."""
    return hourly_success.run(spark, data_dir, new_scratch_path(spark, "stream"))


def stream_traffic_lights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily traffic-light grades as retries and late data arrive."""
    return traffic_lights.run(spark, data_dir, new_scratch_path(spark, "stream"))


def stream_gateway_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to the gateway responses that arrive within the allowed delay."""
    return gateway_match.run(spark, data_dir, new_scratch_path(spark, "stream"))


def stream_try_auth_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each TRY order's authorization state using only the transaction log."""
    return auth_state.run(spark, data_dir, new_scratch_path(spark, "stream"))


def stream_payment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each order's attempts into checkout sessions."""
    return sessions.run(spark, data_dir, new_scratch_path(spark, "stream"))


def stream_unrecovered_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for failed payments not followed by a success within twenty minutes."""
    return unrecovered_failures.run(spark, data_dir, new_scratch_path(spark, "stream"))


def stream_change_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily transaction totals from the change feed."""
    return change_totals.run(spark, data_dir, new_scratch_path(spark, "stream"))
