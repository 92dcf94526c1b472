"""Revenue metrics not captured by success rates: dunning recoveries, add-ons and unpaid orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    min_by,
    struct,
    to_date,
    when,
)

from tillwatch import rules
from tillwatch.functions.columns import (
    any_row,
    first_matching_label,
    is_true,
    sum_money,
    alias_columns,
)
from tillwatch.functions.rates import success_rate
from tillwatch.operators.enrich import is_receipt
from tillwatch.operators.staging import TIME_ORDER


def billed_orders(attempts: DataFrame, recurring: DataFrame) -> DataFrame:
    """Return each subscription order's billing date, first charge and, if paid, delay and amount."""
    billing_date = to_date(F.min("txn_time"))
    first_payment = F.min(when(col("succeeded"), struct(*TIME_ORDER, "amount")))
    agg_cols = alias_columns(
        billing_date=billing_date,
        first_charge=F.min(
            struct(
                *TIME_ORDER, "token", "amount", "pmt_method", "succeeded", "fraud_flag"
            )
        ),
        wait_days=datediff(to_date(first_payment["txn_time"]), billing_date),
        paid_amount=first_payment["amount"],
    )
    orders = attempts.filter(is_receipt()).groupBy("order_id").agg(*agg_cols)
    # Avoid a semi join: Spark may push it below the aggregation, where hot orders would skew it.
    return orders.join(recurring.select("order_id").distinct(), "order_id")


def dunning_recovery(attempts: DataFrame, recurring: DataFrame) -> DataFrame:
    """Count subscription orders paid within 0, 3, 7 and 14 days and overall, per billing date."""
    wait_days = col("wait_days")
    metrics = alias_columns(
        order_count=count("*"),
        paid_same_day=count_if(wait_days == 0),
        **{f"paid_by_day_{days}": count_if(wait_days <= days) for days in (3, 7, 14)},
        paid_ever=count(wait_days),
        recovered_amount=sum_money(when(wait_days > 0, col("paid_amount"))),
        final_rate=success_rate(count(wait_days), count("*")),
    )
    return billed_orders(attempts, recurring).groupBy("billing_date").agg(*metrics)


def sub_rates_by_attempt(purchases: DataFrame, recurring: DataFrame) -> DataFrame:
    """Compute subscription success rates by billing attempt count and inclusion in the report."""
    charges = purchases.filter(
        (col("order_type") == rules.SUB)
        & (col("stage") == rules.CAPTURE_FULL)
        & col("order_id").isNotNull()
    )
    orders = charges.groupBy("order_id").agg(any_row(col("succeeded")).alias("paid"))
    billing_counts = recurring.groupBy("order_id").agg(
        *alias_columns(
            billing_attempts=F.max("attempts"), in_report=any_row(col("attempts") == 1)
        )
    )
    order_count = count("*")
    paid_count = count_if("paid")
    return (
        orders.join(billing_counts, "order_id", "left")
        .groupBy("billing_attempts", is_true(col("in_report")).alias("in_report"))
        .agg(
            *alias_columns(
                order_count=order_count,
                paid_orders=paid_count,
                rate=success_rate(paid_count, order_count),
            )
        )
    )


def post_purchase_uptake(purchases: DataFrame) -> DataFrame:
    """Compute attempted and paid add-on orders and their revenue per day, order type and method."""
    group_cols = ["first_date", "order_type", "pmt_method"]
    is_addon = col("stage") == rules.CAPTURE_POST_PURCHASE
    flags = {
        "paid_orders": (col("stage") == rules.CAPTURE_FULL) & col("succeeded"),
        "addon_orders": is_addon,
        "addon_paid_orders": is_addon & col("succeeded"),
    }
    # A transaction has one row per response. Only paid add-ons need a deduplication key, so that
    # each amount is summed once.
    paid_addon = when(flags["addon_paid_orders"], struct("txn_id", "amount")).alias(
        "charge"
    )
    charges = (
        purchases.filter(col("order_id").isNotNull())
        .groupBy(*group_cols, "order_id", paid_addon)
        .agg(*(any_row(flag).alias(name) for name, flag in flags.items()))
    )
    orders = charges.groupBy(*group_cols, "order_id").agg(
        *(F.max(name).alias(name) for name in flags),
        F.sum("charge.amount").alias("amount"),
    )
    return orders.groupBy(*group_cols).agg(
        *(count_if(name).alias(name) for name in flags),
        sum_money(col("amount")).alias("addon_amount"),
    )


def unpaid_order_value(attempts: DataFrame) -> DataFrame:
    """Sum the value of orders with no successful attempt by day, last method and last cause."""
    orders = attempts.groupBy("order_id").agg(
        *alias_columns(
            paid=any_row(col("succeeded")),
            first=F.min(struct(*TIME_ORDER, "amount")),
            last=F.max(struct(*TIME_ORDER, "pmt_method", "succeeded", "fraud_flag")),
        )
    )
    causes = {
        "unknown": col("last.succeeded").isNull(),
        "fraud": col("last.fraud_flag"),
    }
    group_cols = alias_columns(
        order_date=to_date("first.txn_time"),
        pmt_method=col("last.pmt_method"),
        cause=first_matching_label(causes, otherwise="payment"),
    )
    order_value = col("first.amount")
    metrics = alias_columns(
        unpaid_orders=count("*"),
        lost_amount=sum_money(order_value),
        largest_order_id=min_by("order_id", struct(-order_value, "order_id")),
    )
    return orders.filter(~col("paid")).groupBy(*group_cols).agg(*metrics)
