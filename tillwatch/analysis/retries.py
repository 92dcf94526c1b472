"""Retry analysis for failed payments: success curves, method switches and eventual success."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, struct, when

from tillwatch.functions.columns import is_true, alias_columns
from tillwatch.functions.times import seconds_between
from tillwatch.operators.attempts import (
    attempt_counts,
    attempt_window,
    payment_attempts,
)
from tillwatch.operators.counts import with_rate
from tillwatch.operators.ranks import rank_values
from tillwatch.operators.sliced_window import lead_value, max_before, sum_before

_ODDS_SCHEMA = pa.schema(
    {
        "txn_type": pa.int32(),
        "pmt_method": pa.string(),
        "fraud_flag": pa.bool_(),
        "failures": pa.int64(),
        "p_next": pa.float64(),
        "p_eventual": pa.float64(),
    }
)


def retry_success_curve(
    log: DataFrame, gateway: DataFrame, max_streak: int = 10
) -> DataFrame:
    """Compute success rate by number of prior consecutive failures, capped at ``max_streak``."""
    window = attempt_window(log, "txn_type")
    attempts = payment_attempts(log, gateway, window.hot_join_keys).drop("token")
    attempts = window.annotate(attempts, position=sum_before(lit(1)))
    reset_position = when(~is_true(~col("succeeded")), col("position") + 1)
    attempts = window.annotate(attempts, run_start=max_before(reset_position))
    streak_length = col("position") - coalesce("run_start", lit(0))
    failures_before = (
        least(streak_length, lit(max_streak)).cast("int").alias("failures_before")
    )
    return with_rate(
        attempts.groupBy("txn_type", "pmt_method", failures_before).agg(
            *attempt_counts()
        )
    )


def method_switch_matrix(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """Count method transitions after failures, with retry successes and the median retry delay."""
    with_next = attempt_window(log, "txn_type").annotate(
        payment_attempts(log, gateway),
        next=lead_value(struct("txn_time", "pmt_method", "succeeded")),
    )
    transitions = with_next.filter(~col("succeeded")).select(
        "txn_type",
        *alias_columns(
            from_method=col("pmt_method"),
            to_method=coalesce("next.pmt_method", lit("none")),
            gap=seconds_between(col("txn_time"), col("next.txn_time")),
            paid=col("next.succeeded"),
        ),
    )
    group_cols = ["txn_type", "from_method", "to_method"]
    ranked_gaps = rank_values(
        transitions, group_cols, "gap", count_if("paid").alias("paid")
    )
    return ranked_gaps.groupBy(*group_cols).agg(
        *alias_columns(
            failures=F.sum("rows"),
            next_successes=F.sum("paid"),
            median_gap_seconds=_median("gap"),
        )
    )


def _median(value_col: str) -> Column:
    """Aggregate ``rank_values`` output to a median by averaging the one or two middle values."""
    rows_below = col("rows_below")
    total = col("group_rows")
    middle_value = when(
        (2 * rows_below <= total) & (2 * (rows_below + col("rows")) >= total),
        col(value_col),
    )
    return (F.min(middle_value) + F.max(middle_value)).cast("double") / 2


def eventual_success_odds(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """Estimate each failure state's probability of success after any number of retries.

    Spark counts the transitions between the twelve failure states. These counts (at most 96)
    define an absorbing Markov chain, which is solved exactly rather than iteratively.
    """
    resolved_attempts = payment_attempts(log, gateway).filter(
        col("succeeded").isNotNull()
    )
    state = struct("txn_type", "pmt_method", "fraud_flag")
    with_next = attempt_window(log, "txn_type").annotate(
        resolved_attempts,
        paid=lead_value(col("succeeded")),
        target=lead_value(when(~col("succeeded"), state)),
    )
    failed = with_next.filter(~col("succeeded"))
    transitions = (
        failed.groupBy(state.alias("source"), "target", "paid").count().collect()
    )

    states = sorted({transition.source for transition in transitions})
    failures = np.zeros(len(states), dtype=np.int64)
    successes = np.zeros(len(states))
    transition_counts = np.zeros((len(states), len(states)))
    for transition in transitions:
        source_idx = states.index(transition.source)
        failures[source_idx] += transition["count"]
        if transition.paid:
            successes[source_idx] += transition["count"]
        elif transition.target is not None:
            transition_counts[
                source_idx, states.index(transition.target)
            ] += transition["count"]
    p_next = successes / failures
    p_eventual = _solve_absorption_probabilities(
        transition_counts / failures[:, None], p_next
    )

    rows = [
        state.asDict()
        | {"failures": count, "p_next": next_prob, "p_eventual": eventual_prob}
        for state, count, next_prob, eventual_prob in zip(
            states, failures, p_next, p_eventual
        )
    ]
    return log.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _ODDS_SCHEMA))


def _solve_absorption_probabilities(
    transitions: np.ndarray, p_next: np.ndarray
) -> np.ndarray:
    """Solve ``p = p_next + transitions @ p``, returning exactly 0 where success is unreachable."""
    identity = np.eye(len(p_next))
    has_path = (
        np.linalg.matrix_power(identity + (transitions > 0), len(p_next)) @ (p_next > 0)
        > 0
    )
    solution = np.linalg.solve(identity - transitions, p_next)
    return np.where(has_path, np.clip(solution, p_next, 1.0), 0.0)
