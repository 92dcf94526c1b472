"""Predict each payment attempt's success probability from point-in-time features."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    hour,
    lit,
    sign,
    struct,
    when,
)

from tillwatch.functions.columns import band, magnitude
from tillwatch.functions.times import seconds_between
from tillwatch.models import classifier
from tillwatch.models.classifier import hash_feature
from tillwatch.operators.attempts import attempt_window, payment_attempts
from tillwatch.operators.enrich import is_before_date
from tillwatch.operators.orders import site_parts
from tillwatch.operators.sliced_window import max_before, lag_value, sum_before


def attempts_with_history(
    log: DataFrame, gateway: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return attempts with ``site_part`` and ``past`` (the order's prior attempt and running counts).

    Attempts with the same timestamp are excluded from each other's history. They all share the
    ``past`` of the first tied attempt.
    """
    window = attempt_window(log)
    attempts = payment_attempts(log, gateway, window.hot_join_keys).drop("token")
    attempt_struct = struct(
        "txn_time", "txn_type", "amount", "pmt_method", "succeeded", "fraud_flag"
    )
    annotated = window.annotate(
        attempts,
        last=lag_value(attempt_struct),
        tries=sum_before(lit(1)),
        failures=sum_before((~col("succeeded")).cast("int")),
    )
    is_first_at_timestamp = col("last.txn_time") < col("txn_time")
    row_history = when(is_first_at_timestamp, struct("tries", "failures", "last"))
    annotated = window.annotate(annotated, shared_past=max_before(row_history))
    return window.attach(annotated, site_parts(orders)).select(
        *attempts.columns,
        "site_part",
        coalesce(row_history, "shared_past").alias("past")
    )


def _build_features() -> Column:
    txn_type = col("txn_type")
    method = col("pmt_method")
    amount = col("amount")
    history, prev = col("past"), col("past.last")
    is_same_method = method == prev["pmt_method"]
    gap_seconds = seconds_between(prev["txn_time"], col("txn_time"))
    return array(
        hash_feature("method", txn_type, method),
        hash_feature("amount", txn_type, magnitude(amount, 2)),
        hash_feature("site", col("site_part")),
        hash_feature("quarter", floor(hour("txn_time") / 6)),
        hash_feature(
            "after", txn_type, prev["txn_type"], prev["succeeded"], prev["fraud_flag"]
        ),
        hash_feature(
            "change", prev["succeeded"], is_same_method, sign(amount - prev["amount"])
        ),
        hash_feature("pause", prev["succeeded"], magnitude(gap_seconds, 10)),
        hash_feature(
            "record",
            band(history["tries"], (2, 4, 8)),
            band(history["failures"], (1, 2, 4, 8)),
        ),
    )


def build_attempt_features(
    log: DataFrame, gateway: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each attempt's timestamp, outcome and point-in-time features (``traits``)."""
    attempts = attempts_with_history(log, gateway, orders)
    return attempts.select(
        "txn_id", "txn_time", "succeeded", _build_features().alias("traits")
    )


def train(attempts: DataFrame, split: dt.date, model_dir: str) -> None:
    """Train and save a model on ``build_attempt_features`` rows before ``split``.

    Attempts with an unknown outcome are excluded.
    """
    train_attempts = attempts.filter(is_before_date(split))
    examples = train_attempts.withColumn("label", col("succeeded").cast("int"))
    classifier.train(
        examples, classifier.logistic_regression(penalty=1e-4), 2, model_dir
    )


def score(attempts: DataFrame, split: dt.date, model_dir: str) -> DataFrame:
    """Predict ``p_success`` for ``build_attempt_features`` rows on or after ``split``."""
    held_out_attempts = attempts.filter(~is_before_date(split)).drop("txn_time")
    return classifier.predict_probability(held_out_attempts, model_dir, "p_success")
