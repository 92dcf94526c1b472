"""Predict which subscription orders that failed on their billing date recover within two weeks."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat

from tillwatch.analysis.revenue import billed_orders
from tillwatch.functions.columns import is_true, magnitude, alias_columns
from tillwatch.models import classifier
from tillwatch.models.classifier import hash_feature, hash_word_features
from tillwatch.operators.attempts import payment_attempts
from tillwatch.operators.enrich import is_decline
from tillwatch.operators.hot_groups import find_hot_keys
from tillwatch.operators.keyed import look_up
from tillwatch.operators.orders import site_parts
from tillwatch.sources.tables import ShopTables

RECOVERY_DAYS = 14


def failed_billings(shop: ShopTables) -> DataFrame:
    """Return orders unpaid on their billing date, with ``recovered`` and first-charge ``traits``.

    The decline message is the strongest predictor: closed accounts never recover, while
    insufficient-funds declines often do.
    """
    hot_tokens = find_hot_keys(shop.log, "token")
    billed = billed_orders(
        payment_attempts(shop.log, shop.gateway, hot_tokens), shop.recurring
    )
    declines = shop.gateway.filter(is_decline())
    messages = declines.groupBy("token").agg(F.min("message").alias("message"))
    unpaid = (
        billed.filter(~col("wait_days").eqNullSafe(0))
        .join(site_parts(shop.orders), "order_id", "left")
        .withColumn("token", col("first_charge.token"))
    )
    with_messages = look_up(
        unpaid, messages, "token", spread_by="order_id", hot=hot_tokens
    )

    charge = col("first_charge")
    charge_features = array(
        hash_feature("site", col("site_part")),
        hash_feature("method", charge["pmt_method"]),
        hash_feature("amount", magnitude(charge["amount"], 2)),
        hash_feature("outcome", charge["succeeded"], charge["fraud_flag"]),
    )
    word_features = hash_word_features(col("message"))
    recovered = is_true(col("wait_days") <= RECOVERY_DAYS)
    return with_messages.select(
        "order_id",
        "billing_date",
        *alias_columns(
            recovered=recovered, traits=concat(charge_features, word_features)
        )
    )


def train(orders: DataFrame, split: dt.date, model_dir: str) -> None:
    """Train and save a model on ``failed_billings`` whose recovery window ended before ``split``."""
    matured_orders = orders.filter(
        col("billing_date") < split - dt.timedelta(days=RECOVERY_DAYS)
    )
    examples = matured_orders.withColumn("label", col("recovered").cast("int"))
    classifier.train(
        examples, classifier.logistic_regression(penalty=3e-3), 2, model_dir
    )


def score(orders: DataFrame, split: dt.date, model_dir: str) -> DataFrame:
    """Predict ``p_recovered`` for ``failed_billings`` on or after ``split``."""
    held_out_orders = orders.filter(col("billing_date") >= split)
    return classifier.predict_probability(held_out_orders, model_dir, "p_recovered")
