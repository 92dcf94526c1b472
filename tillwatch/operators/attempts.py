"""Build one row per payment attempt, resolving multiple gateway responses to a single outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillwatch.functions.columns import is_true, alias_columns
from tillwatch.operators import enrich
from tillwatch.operators.sliced_window import SlicedWindow, sum_before
from tillwatch.operators.staging import build_order_window


def filter_attempts(log: DataFrame) -> DataFrame:
    """Filter the log to positive-amount auths and receipts with an order ID and a timestamp."""
    has_order_and_time = col("order_id").isNotNull() & col("txn_time").isNotNull()
    return enrich.try_candidates(log).filter(has_order_and_time)


def response_kind_conditions() -> dict[str, Column]:
    """Return predicates for approved, declined and silent (no verdict) gateway responses."""
    verdict = enrich.gateway_verdict()
    return {
        "approved": is_true(verdict),
        "declined": is_true(~verdict),
        "silent": verdict.isNull(),
    }


def resolve_outcome(
    has_approval: Column, has_decline: Column, has_null_verdict: Column
) -> Column:
    """Resolve an attempt's outcome from the kinds of gateway response it received.

    Any approval takes precedence. A response with no verdict falls back to the shop's logged
    outcome, so when one is present, a logged success overrides a decline.
    """
    log_success = col("is_successful")
    return (
        when(has_approval | (has_null_verdict & log_success), True)
        .when(has_decline, False)
        .otherwise(log_success)
    )


def _summarize_by_token(gateway: DataFrame) -> DataFrame:
    """Aggregate to one row per token, with flags for each response kind and any fraud mention."""
    by_token = gateway.filter(col("token").isNotNull()).groupBy("token")
    conditions = response_kind_conditions() | {"fraud_flag": enrich.mentions_fraud()}
    return by_token.agg(
        *(F.max(condition).alias(name) for name, condition in conditions.items())
    )


def payment_attempts(
    log: DataFrame, gateway: DataFrame, hot_tokens: enrich.HotTokens = None
) -> DataFrame:
    """Return the log's attempts enriched with ``pmt_method``, ``succeeded`` and ``fraud_flag``."""
    succeeded = resolve_outcome(*map(col, response_kind_conditions()))
    return enrich.join_gateway(
        filter_attempts(log), _summarize_by_token(gateway), hot_tokens
    ).select(
        "txn_id",
        "order_id",
        "txn_time",
        "txn_type",
        "amount",
        "token",
        "pmt_method",
        *alias_columns(succeeded=succeeded, fraud_flag=is_true(col("fraud_flag"))),
    )


def attempt_window(log: DataFrame, *extra_keys: str) -> SlicedWindow:
    """Build the window over each order's attempts, sampling only the log."""
    return build_order_window(filter_attempts(log), *extra_keys)


def numbered_attempts(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """Return ``payment_attempts`` with a 1-based ``attempt_no`` per order and transaction type."""
    window = attempt_window(log, "txn_type")
    attempts = payment_attempts(log, gateway, window.hot_join_keys)
    with_prior_count = window.annotate(attempts, earlier=sum_before(lit(1)))
    return with_prior_count.select(
        *attempts.columns, (col("earlier") + 1).alias("attempt_no")
    )


def attempt_counts() -> list[Column]:
    """Return aggregates for ``attempts`` (including unknown outcomes) and ``successes``."""
    return alias_columns(attempts=count("*"), successes=count_if("succeeded"))


def fraud_failure_count() -> Column:
    """Return the ``fraud_failures`` aggregate, which counts failed attempts flagged as fraud."""
    return count_if(~col("succeeded") & col("fraud_flag")).alias("fraud_failures")
