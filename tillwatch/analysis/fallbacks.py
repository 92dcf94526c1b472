"""Validate the fallback rules for stage and order type against gateway-labeled transactions.

The rates rely on these rules when gateway labels are missing, as for most PayPal transactions.
Masking all gateway labels and comparing the predictions with them measures each rule's accuracy.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillwatch.functions.columns import alias_columns, explode_rows
from tillwatch.functions.rates import success_rate
from tillwatch.operators import enrich, staging
from tillwatch.operators.orders import resolve_order_type

_STAGE_FIELD = "gateway_sub_type"
_TYPE_FIELD = "gateway_order_type"


def apply_fallback_rules(log: DataFrame, orders: DataFrame) -> DataFrame:
    """Return a prediction (``guess``) per transaction and applicable rule, without gateway data.

    ``field`` names the gateway report column being predicted. All three rules are evaluated in a
    single pass over the orders.
    """
    candidates_df = enrich.try_candidates(log)
    window = staging.build_order_window(candidates_df)
    is_purchase = staging.is_purchase()
    history_df = staging.add_order_history(
        enrich.classify_without_gateway(candidates_df), window, is_purchase
    )
    resolved_df = resolve_order_type(
        staging.join_subscription_mark(history_df, window, orders)
    )
    fallback_rules = {
        "try_stage": (_STAGE_FIELD, when(staging.in_try_order(), staging.try_stage())),
        "purchase_stage": (_STAGE_FIELD, when(is_purchase, staging.purchase_stage())),
        "order_type": (_TYPE_FIELD, when(is_purchase, col("order_type"))),
    }
    predictions = explode_rows(
        alias_columns(rule=lit(rule), field=lit(field), guess=prediction)
        for rule, (field, prediction) in fallback_rules.items()
    )
    return resolved_df.select("txn_id", "token", "pmt_method", predictions).dropna(
        subset="guess"
    )


def fallback_rule_audit(
    log: DataFrame, gateway: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return ``txn_count`` and ``share_pct`` of each true ``label`` by rule, method and prediction.

    A transaction counts once per distinct label of its token. Both sides are aggregated by token
    before the join, so a token that is frequent in both does not cause a row explosion.
    """
    group_cols = ["rule", "pmt_method", "guess"]
    predictions = apply_fallback_rules(log, orders).dropna(subset="token")
    token_counts = predictions.groupBy("token", "field", *group_cols).count()
    labels = gateway.unpivot("token", [_STAGE_FIELD, _TYPE_FIELD], "field", "label")
    joined_df = token_counts.join(labels.dropna().distinct(), ["token", "field"])
    label_counts = joined_df.groupBy(*group_cols, "label").agg(
        F.sum("count").alias("txn_count")
    )
    group_total = F.sum("txn_count").over(Window.partitionBy(*group_cols))
    return label_counts.withColumn(
        "share_pct", success_rate(col("txn_count"), group_total)
    )
