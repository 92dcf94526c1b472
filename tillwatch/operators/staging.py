"""Assign a stage to each transaction based on its order's history.

``add_order_history`` adds order-level window columns to every row in one pass. The stage rules are
then plain expressions on those columns. Rows with a null order id are treated as a single order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from tillwatch import rules
from tillwatch.functions.columns import first_matching_label, is_true
from tillwatch.functions.times import to_business_time, whole_minutes_between
from tillwatch.operators import enrich
from tillwatch.operators.enrich import DateRange, is_auth, is_paypal, is_receipt
from tillwatch.operators.orders import resolve_order_type, subscription_orders
from tillwatch.operators.sliced_window import (
    SlicedWindow,
    group_first,
    group_max,
    group_min,
    max_before,
)

TIME_ORDER = ("txn_time", "txn_id")


def build_order_window(log: DataFrame, *extra_keys: str) -> SlicedWindow:
    """Build a window over ``log``, partitioned by order and sorted by time, then transaction id.

    If ``log`` still has a ``token`` column, the window's ``hot_join_keys`` are the skewed tokens.
    """
    join_key = "token" if "token" in log.columns else None
    return SlicedWindow(log, ["order_id", *extra_keys], TIME_ORDER, join_key)


def is_purchase(date_range: DateRange | None = None) -> Column:
    """Check whether a classified row is a BUY or SUB receipt with a timestamp in ``date_range``.

    A receipt without a gateway label always counts as BUY or SUB, even in a TRY order.
    """
    label = col("gateway_order_type")
    is_purchase_type = label.isNull() | label.isin(rules.BUY, rules.SUB)
    return is_receipt() & enrich.in_date_range(date_range) & is_purchase_type


def add_order_history(
    df: DataFrame, window: SlicedWindow, purchase_filter: Column
) -> DataFrame:
    """Add the order-level window columns required by the stage rules to classified rows.

    The purchase aggregates only include rows matching ``purchase_filter``. Columns that are unused
    downstream are pruned from the query plan.
    """
    txn_time = col("txn_time")
    amount = col("amount")
    succeeded = col("succeeded")
    return window.annotate(
        df.drop("ec_type").withColumn("by_paypal", is_paypal()),
        first_time=group_min(txn_time),
        first_auth_amount=group_first(when(is_auth(), amount)),
        prior_failed_auth=max_before(is_auth() & ~succeeded).skipping_ties(),
        last_large_receipt_time=group_max(when(is_large_receipt(), txn_time)),
        first_purchase_time=group_min(when(purchase_filter, txn_time)),
        prior_max_paid=max_before(
            when(purchase_filter & succeeded, amount)
        ).skipping_ties(),
    )


def is_large_receipt() -> Column:
    """Check whether the row is a receipt above the shipping limit.

    An amount equal to the limit counts as neither a large receipt nor a shipping charge.
    """
    return is_receipt() & (col("amount") > rules.SHIPPING_LIMIT)


def labelled_try_stage() -> Column:
    """Return the gateway label, falling back to the TRY stage inferred from type and amount."""
    fallback_rules = {
        rules.AUTH_ORIGINAL: is_auth(),
        rules.CAPTURE_SHIPPING: col("amount") < rules.SHIPPING_LIMIT,
    }
    return coalesce(
        "gateway_sub_type",
        first_matching_label(fallback_rules, otherwise=rules.CAPTURE_FOLLOW_UP),
    )


def labelled_purchase_stage() -> Column:
    """Return the gateway label, defaulting to the main charge (``CAPTURE_FULL``)."""
    return coalesce("gateway_sub_type", lit(rules.CAPTURE_FULL))


def is_lowered_retry() -> Column:
    """Check for a PayPal auth below the first auth amount, after a failed auth by any method."""
    is_lower_amount = col("amount") < col("first_auth_amount")
    return is_true(
        col("by_paypal") & is_auth() & col("prior_failed_auth") & is_lower_amount
    )


def is_paypal_followup() -> Column:
    """Check whether a PayPal row is its order's latest receipt above the shipping limit."""
    is_latest = col("txn_time") == col("last_large_receipt_time")
    return is_true(col("by_paypal") & is_large_receipt() & is_latest)


def minutes_since_first_purchase() -> Column:
    """Return the whole minutes elapsed since the order's first purchase receipt."""
    return whole_minutes_between(col("first_purchase_time"), col("txn_time"))


def is_addon() -> Column:
    """Check whether a purchase looks like a post-purchase add-on.

    For PayPal, it must occur more than ``POST_PURCHASE_MINUTES`` after the order's first purchase.
    For other methods, it must exceed the order's largest earlier successful purchase.
    """
    is_late = minutes_since_first_purchase() > rules.POST_PURCHASE_MINUTES
    exceeds_prior_max = col("amount") > col("prior_max_paid")
    return is_true(when(col("by_paypal"), is_late).otherwise(exceeds_prior_max))


def in_try_order() -> Column:
    """Check whether the row's order has an auth. Requires the ``add_order_history`` columns."""
    return col("first_auth_amount").isNotNull()


def try_stage() -> Column:
    """Return the final stage of a TRY row. Requires the ``add_order_history`` columns."""
    label = labelled_try_stage()
    is_modified_auth = (label == rules.AUTH_ORIGINAL) & is_lowered_retry()
    return when(is_modified_auth, rules.AUTH_MODIFIED).otherwise(label)


def purchase_stage() -> Column:
    """Return the final stage of a purchase. Requires the ``add_order_history`` columns."""
    label = labelled_purchase_stage()
    is_post_purchase = (label == rules.CAPTURE_FULL) & is_addon()
    return when(is_post_purchase, rules.CAPTURE_POST_PURCHASE).otherwise(label)


def stage_try_rows(classified: DataFrame, window: SlicedWindow) -> DataFrame:
    """Filter to orders with an auth and add ``stage``, ``is_followup`` and the order start dates.

    The daily report attributes an order to its UTC ``first_date``, while the deep dive uses its
    ``first_local_date`` in the business time zone.
    """
    history = add_order_history(classified, window, lit(False))
    first_time = col("first_time")
    return history.filter(in_try_order()).withColumns(
        {
            "stage": try_stage(),
            "is_followup": is_paypal_followup(),
            "first_date": to_date(first_time),
            "first_local_date": to_date(to_business_time(first_time)),
        }
    )


def stage_purchases(
    classified: DataFrame, window: SlicedWindow, orders: DataFrame
) -> DataFrame:
    """Filter to BUY and SUB receipts and add ``order_type``, ``stage`` and ``first_date``."""
    staged = add_order_history(
        classified.filter(is_purchase()), window, lit(True)
    ).withColumns(
        {"stage": purchase_stage(), "first_date": to_date("first_purchase_time")}
    )
    return resolve_order_type(join_subscription_mark(staged, window, orders))


def join_subscription_mark(
    df: DataFrame, window: SlicedWindow, orders: DataFrame
) -> DataFrame:
    """Left join each order's subscription ``mark`` to its transactions, per slice for hot orders."""
    return window.attach(df, subscription_orders(orders))


def get_staged_purchases(
    log: DataFrame, gateway: DataFrame, orders: DataFrame
) -> DataFrame:
    """Run ``stage_purchases`` over the full history, without a duplicate row per gateway response."""
    receipts = enrich.purchase_candidates(log)
    window = build_order_window(receipts)
    return stage_purchases(
        enrich.classify(receipts, gateway, window.hot_join_keys), window, orders
    )


def try_transactions(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """List the staged transactions of TRY orders, one row per gateway response."""
    candidates = enrich.try_candidates(log)
    window = build_order_window(candidates)
    classified = enrich.classify_verbatim(candidates, gateway, window.hot_join_keys)
    staged = stage_try_rows(classified, window).select(
        "txn_id",
        "order_id",
        "txn_time",
        "txn_type",
        "amount",
        "pmt_method",
        "succeeded",
        "fraud_flag",
        "stage",
        "is_followup",
        "first_date",
        "first_local_date",
        "copies",
    )
    return enrich.restore_duplicates(staged, gateway)


def purchase_transactions(
    log: DataFrame,
    gateway: DataFrame,
    orders: DataFrame,
    date_range: DateRange | None = None,
) -> DataFrame:
    """List the staged BUY and SUB receipts, one row per gateway response.

    Rows outside ``date_range`` are ignored, so an older order is dated by its first row in range.
    """
    receipts = enrich.purchase_candidates(log, date_range)
    window = build_order_window(receipts)
    classified = enrich.classify_verbatim(receipts, gateway, window.hot_join_keys)
    staged = stage_purchases(classified, window, orders).select(
        "txn_id",
        "order_id",
        "txn_time",
        "amount",
        "pmt_method",
        "succeeded",
        "fraud_flag",
        "order_type",
        "stage",
        "first_date",
        "copies",
    )
    return enrich.restore_duplicates(staged, gateway)
