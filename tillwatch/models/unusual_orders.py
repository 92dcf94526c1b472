"""Compute an anomaly score for each order relative to other orders of the same kind.

Each order has twelve binned features. A feature's surprisal is the negative log of its bin's
relative frequency within the order kind, and the score is the sum, in bits: a histogram-based
outlier score (Goldstein and Dengel, 2012). It needs only counts and shows which features
contributed most.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    from_json,
    isnotnull,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from tillwatch import rules
from tillwatch.functions.columns import (
    array_sum,
    first_matching_label,
    magnitude,
    alias_columns,
)
from tillwatch.operators.attempts import attempt_window, payment_attempts
from tillwatch.operators.enrich import is_auth, is_receipt
from tillwatch.operators.orders import subscription_orders
from tillwatch.operators.sliced_window import lag_value
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import ShopTables

# Each feature is binned on a log scale, by the highest power of its base that the value reaches.
FEATURE_LOG_BASES = {
    "attempts": 2,
    "failures": 2,
    "fraud_blocks": 2,
    "unknown_outcomes": 2,
    "method_switches": 2,
    "raised_retries": 2,
    "paid_again": 2,
    "largest_amount": 4,
    "shortest_pause_seconds": 10,
    "span_days": 4,
    "captured_per_authorized": 2,
    "seconds_before_auth": 10,
}

_NOT_APPLICABLE = -1
_MAX_REASONS = 3


def unusual_order_scores(shop: ShopTables) -> DataFrame:
    """Return ``order_kind``, ``score`` and the top ``reasons`` for every order with attempts.

    Each reason names a feature and its bin, e.g. ``failures=4+`` for four to seven failures.
    """
    orders = materialize(build_order_features(shop))
    surprisal_lookup = _build_surprisal_lookup(orders)

    def get_surprisal(bin_id: Column, feature_index: Column) -> Column:
        return surprisal_lookup[col("order_kind")][feature_index][bin_id.cast("string")]

    with_surprisals = orders.withColumn(
        "traits", sort_array(transform("traits", get_surprisal), asc=False)
    )
    score = F.round(array_sum(col("traits.bits")), 3)
    reasons = array_join(F.slice("traits.text", 1, _MAX_REASONS), ", ")
    return with_surprisals.withColumns({"score": score, "reasons": reasons}).drop(
        "traits"
    )


def build_order_features(shop: ShopTables) -> DataFrame:
    """Return one row per order, with each ``FEATURE_LOG_BASES`` feature's bin in ``traits``."""
    attempts = attempt_window(shop.log).annotate(
        payment_attempts(shop.log, shop.gateway),
        last=lag_value(
            struct("txn_time", "txn_type", "amount", "pmt_method", "succeeded")
        ),
    )
    feature_aggs = _feature_aggregates()
    orders = attempts.groupBy("order_id").agg(
        *alias_columns(
            has_auth=F.max(is_auth()),
            first_date=to_date(F.min("txn_time")),
            **feature_aggs,
        )
    )
    billed = shop.recurring.select("order_id", lit(rules.SUB).alias("mark"))
    subscriptions = subscription_orders(shop.orders).unionByName(billed).distinct()
    order_kind = first_matching_label(
        {"TRY": col("has_auth"), rules.SUB: isnotnull("mark")}, rules.BUY
    )
    feature_bins = array(
        *(
            coalesce(magnitude(col(name), base), lit(_NOT_APPLICABLE))
            for name, base in FEATURE_LOG_BASES.items()
        )
    )
    return orders.join(subscriptions, "order_id", "left").select(
        "order_id",
        order_kind.alias("order_kind"),
        "first_date",
        "attempts",
        feature_bins.alias("traits"),
    )


def _feature_aggregates() -> dict[str, Column]:
    amount, txn_time, succeeded, prev = map(
        col, ("amount", "txn_time", "succeeded", "last")
    )
    is_same_type = col("txn_type") == prev["txn_type"]
    paid_amount = when(succeeded, amount.cast("double"))
    captured = F.sum(when(is_receipt(), paid_amount))
    authorized = F.max(when(is_auth(), paid_amount))
    return {
        "attempts": count("*"),
        "failures": count_if(~succeeded),
        "fraud_blocks": count_if(~succeeded & col("fraud_flag")),
        "unknown_outcomes": count_if(succeeded.isNull()),
        "method_switches": count_if(col("pmt_method") != prev["pmt_method"]),
        "raised_retries": count_if(
            is_same_type & ~prev["succeeded"] & (amount > prev["amount"])
        ),
        "paid_again": count_if(
            is_same_type & prev["succeeded"] & succeeded & (amount == prev["amount"])
        ),
        "largest_amount": F.max(amount),
        "shortest_pause_seconds": F.min(txn_time - prev["txn_time"]).cast("bigint"),
        "span_days": datediff(F.max(txn_time), F.min(txn_time)),
        "captured_per_authorized": F.round(captured, 2) / authorized,
        "seconds_before_auth": (
            F.min(when(is_auth(), txn_time)) - F.min(txn_time)
        ).cast("bigint"),
    }


def _build_surprisal_lookup(orders: DataFrame) -> Column:
    """Build a literal lookup of ``bits`` and ``text`` by order kind, feature index and bin.

    Each feature has at most 64 bins, so the lookup has under 2,500 entries at any data volume.
    """
    bins = orders.select("order_kind", posexplode("traits").alias("slot", "level"))
    frequency = col("count") / F.sum("count").over(
        Window.partitionBy("order_kind", "slot")
    )
    surprisals = (
        bins.groupBy(bins.columns).count().select(*bins.columns, -log2(frequency))
    )
    lookup = defaultdict(lambda: [{} for _ in FEATURE_LOG_BASES])
    for order_kind, feature_index, bin_id, bits in surprisals.collect():
        name, base = list(FEATURE_LOG_BASES.items())[feature_index]
        bin_label = (
            f"{base ** (bin_id - 1)}+"
            if bin_id > 0
            else {0: "0", _NOT_APPLICABLE: "none"}[bin_id]
        )
        lookup[order_kind][feature_index][bin_id] = {
            "bits": bits,
            "text": f"{name}={bin_label}",
        }
    schema = "map<string, array<map<string, struct<bits: double, text: string>>>>"
    return from_json(lit(json.dumps(lookup)), schema)
