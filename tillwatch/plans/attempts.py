"""Queries that analyse individual payment attempts and gateway responses."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analysis import (
    incidents,
    irregularities,
    profiles,
    retries,
    revenue,
    sketches,
    try_orders,
)
from tillwatch.jobs import loading
from tillwatch.operators import attempts, periods
from tillwatch.plans.dates import AS_OF
from tillwatch.sources.schemas import GATEWAY_REPORT
from tillwatch.sources.scratch import new_scratch_path
from tillwatch.sources.tables import (
    read_payments_with_load_time,
    read_payments,
    read_table,
    scan_recurring_orders,
    scan_transactions,
)


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempts.payment_attempts(*read_payments(spark, data_dir))


def payment_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per actual payment attempt, with its attempt number and outcome."""
    return attempts.numbered_attempts(*read_payments(spark, data_dir))


def retry_success_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate by number of consecutive prior failures."""
    return retries.retry_success_curve(*read_payments(spark, data_dir))


def method_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment method transitions after a failure, with retry delay and success rate."""
    return retries.method_switch_matrix(*read_payments(spark, data_dir))


def eventual_success_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual success for each type of failed payment."""
    return retries.eventual_success_odds(*read_payments(spark, data_dir))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were charged the same amount twice within a minute."""
    return irregularities.duplicate_charges(*read_payments(spark, data_dir))


def attempt_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing and retry storms: four or more attempts per order within ten minutes."""
    return irregularities.attempt_bursts(*read_payments(spark, data_dir))


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of orders connected by shared tokens, such as rebuilt carts."""
    return irregularities.linked_order_groups(scan_transactions(spark, data_dir))


def auth_capture_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each successful TRY receipt to its auth and flag unmatched receipts."""
    return try_orders.auth_capture_match(*read_payments(spark, data_dir))


def dunning_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final renewal rate from subscription orders paid in the days after billing."""
    recurring = scan_recurring_orders(spark, data_dir)
    return revenue.dunning_recovery(_attempts(spark, data_dir), recurring)


def unpaid_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the value of orders with no successful payment, by day, method and cause."""
    return revenue.unpaid_order_value(_attempts(spark, data_dir))


def hourly_success_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment success rates by weekday and hour in the business time zone."""
    return profiles.hourly_success_profile(_attempts(spark, data_dir))


def amount_decile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success and fraud block rates by exact amount decile."""
    return profiles.amount_decile_rates(_attempts(spark, data_dir))


def mix_adjusted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight weekly success rates to the long-run mix of methods, amounts and types."""
    return profiles.mix_adjusted_rate(_attempts(spark, data_dir))


def decline_message_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in the frequency of decline messages."""
    return incidents.decline_message_spikes(read_table(spark, data_dir, GATEWAY_REPORT))


def provider_outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: consecutive hours in which most of a provider's orders failed to pay."""
    return incidents.provider_outage_windows(*read_payments(spark, data_dir))


def drop_root_cause_search(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Find the traffic segments that best explain yesterday's excess failures."""
    log, gateway = read_payments(spark, data_dir)
    return incidents.drop_root_cause_search(log, gateway, periods.report_date(as_of))


def approx_period_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order counts per date and period from stored daily sketches."""
    daily_sketches = loading.store_order_sketches(
        spark, data_dir, new_scratch_path(spark, "sketches")
    )
    return sketches.approx_period_orders(daily_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles by month, type, method and outcome."""
    return sketches.approx_amount_quantiles(_attempts(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily ingestion lag of both feeds, to decide when the report can safely run."""
    return sketches.approx_arrival_lag(*read_payments_with_load_time(spark, data_dir))


def approx_frequent_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most frequent decline messages, with approximate counts."""
    return sketches.approx_frequent_declines(
        read_table(spark, data_dir, GATEWAY_REPORT)
    )
