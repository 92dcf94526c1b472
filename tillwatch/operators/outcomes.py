"""Aggregate transactions into attempt and success flags per order, funnel and payment method.

All four funnels are computed in one aggregation by order. For each charge type, a row contributes
a bitmask with three bits per payment method, and an order's bitmask is the bitwise OR of its rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    shiftright,
    to_date,
    when,
)

from tillwatch import rules
from tillwatch.functions.columns import cached_expression, alias_columns, explode_rows
from tillwatch.operators import enrich, staging
from tillwatch.operators.orders import first_attempt_orders, subscription_orders
from tillwatch.operators.sliced_window import SlicedWindow
from tillwatch.sources.tables import ShopTables

OUTCOME_KEY = ("funnel", "order_id", "pmt_method")
TRY_FUNNELS = (rules.TRY_AUTH_FUNNEL, rules.TRY_SHIP_FUNNEL)
PURCHASE_FUNNELS = (rules.BUY_FUNNEL, rules.SUB_FUNNEL)

# The aggregate function applied per order to each column of ``contributions``.
ORDER_AGGREGATORS: dict[str, Callable[[str], Column]] = {
    # Bitmasks for the two TRY steps.
    "auth": bit_or,
    "shipping": bit_or,
    # Bitmasks for main charges, by gateway order type.
    "buy": bit_or,
    "sub": bit_or,
    "untyped": bit_or,
    # Whether the order is a TRY order, and its start times for the TRY and purchase funnels.
    "has_auth": F.max,
    "began": F.min,
    "purchase_began": F.min,
}

_PRESENT = 0b001
_ATTEMPTED = 0b010
_SUCCESS = 0b100
_BITS_PER_METHOD = 3
_ALL_METHODS_MASK = 0b001_001_001

# Packed layout: two bits per field below, holding its value's index, then each charge's bitmask.
_FACT_VALUES = {
    "txn_type": (None, rules.TXN_TYPE_RECEIPT, rules.TXN_TYPE_AUTH),
    "succeeded": (None, False, True),
    "pmt_method": (None, *rules.METHODS),
    "purchase": (False, True),
}
_BITS_PER_CHARGE = _BITS_PER_METHOD * len(rules.METHODS)
_CHARGE_SHIFTS = {
    charge_type: 2 * len(_FACT_VALUES) + _BITS_PER_CHARGE * index
    for index, charge_type in enumerate(("auth", "shipping", "buy", "sub", "untyped"))
}


def counts_as_attempt() -> Column:
    """Return whether a receipt counts toward a rate. Card payments blocked for fraud do not."""
    return (
        (col("pmt_method") != rules.CREDIT_CARD) | col("succeeded") | ~col("fraud_flag")
    )


def order_funnels(shop: ShopTables) -> DataFrame:
    """Return one row per funnel and reportable order, with ``first_date`` and outcome flags.

    ``attempted`` and ``success`` are each true if true for any method, so an order with only a
    successful reduced-amount auth has ``success`` without ``attempted``. Per-method flags such as
    ``CC_attempted`` and ``CC_success`` are null if the method was not used.
    """
    return keep_first_attempts(all_order_funnels(shop))


def all_order_funnels(
    shop: ShopTables, funnels: Sequence[rules.Funnel] = rules.FUNNELS
) -> DataFrame:
    """Return unfiltered ``order_funnels``, with the first-attempt rule as an ``in_report`` flag."""
    log = shop.log if includes_try(funnels) else enrich.purchase_candidates(shop.log)
    txn_contributions = log_contributions(log, shop.gateway, staging.is_purchase())
    return split_into_funnels(
        aggregate_contributions(txn_contributions, "order_id"), shop, funnels=funnels
    )


def includes_try(funnels: Sequence[rules.Funnel]) -> bool:
    """Return whether any funnel is a TRY funnel, which needs auths and full order history."""
    return not set(funnels).isdisjoint(TRY_FUNNELS)


def keep_first_attempts(funnels: DataFrame) -> DataFrame:
    """Filter out SUB orders without a first billing attempt, which are dunning retries."""
    return funnels.filter("in_report").drop("in_report")


def try_funnels(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """Return the TRY rows of ``order_funnels`` plus ``began``, without reading the order tables."""
    return aggregate_try_funnels(log_contributions(log, gateway, lit(False)))


def aggregate_try_funnels(txn_contributions: DataFrame) -> DataFrame:
    """Aggregate the output of ``contributions`` into ``try_funnels`` rows."""
    return _explode_funnels(
        aggregate_contributions(txn_contributions, "order_id"), TRY_FUNNELS, "began"
    )


def explode_by_method(funnels: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``order_funnels`` into one outcome row per funnel, order and payment method used."""
    methods = explode_rows(
        alias_columns(
            pmt_method=lit(method),
            first_date=col("first_date"),
            attempted=col(f"{metric}_attempted"),
            success=col(f"{metric}_success"),
        )
        for metric, method in rules.METHOD_BY_METRIC.items()
    )
    return funnels.select("funnel", "order_id", methods, *extra_columns).filter(
        isnotnull("attempted")
    )


def purchase_outcomes(shop: ShopTables) -> DataFrame:
    """Return the outcomes of every BUY and SUB order, with the ``in_report`` flag."""
    return explode_by_method(all_order_funnels(shop, PURCHASE_FUNNELS), "in_report")


def with_order_type(purchases: DataFrame) -> DataFrame:
    """Replace the ``funnel`` column with ``order_type``, either ``BUY`` or ``SUB``."""
    order_type = when(col("funnel") == rules.SUB_FUNNEL.code, rules.SUB).otherwise(
        rules.BUY
    )
    return purchases.withColumn("funnel", order_type).withColumnRenamed(
        "funnel", "order_type"
    )


def log_contributions(
    log: DataFrame, gateway: DataFrame, is_purchase: Column, *extra_columns: str
) -> DataFrame:
    """Compute ``contributions`` from a raw log, keeping ``order_id`` and ``extra_columns``."""
    candidates = enrich.try_candidates(log)
    window = staging.build_order_window(candidates)
    classified = enrich.classify(candidates, gateway, window.hot_join_keys)
    return contributions(classified, window, is_purchase, *extra_columns).select(
        "order_id", *extra_columns, *ORDER_AGGREGATORS
    )


def contributions(
    classified: DataFrame,
    window: SlicedWindow,
    is_purchase: Column,
    *extra_columns: str,
    repeat: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute the ``ORDER_AGGREGATORS`` input columns for each row, given its order's history.

    The bitmasks are derived from the labels and packed into one integer before the shuffle. Order
    history can only clear bits: a reduced-amount retry is not an attempt, and an add-on is not a
    main charge. The window's columns and ``extra_columns`` are passed through.

    ``repeat`` replicates the shuffled rows into the partitions of a subdivided window. Its input
    has a ``purchase`` column, which it may clear for some copies.
    """
    labelled = classified.withColumns(
        {"purchase": is_purchase, "charge": _charge_bits()}
    )
    passthrough_columns = dict.fromkeys(
        [*window.shuffle_keys, *window.order, "amount", *extra_columns]
    )
    packed = labelled.withColumns(_labelled_bits()).select(
        *passthrough_columns, _pack_facts().alias("packed")
    )
    rows = window.gathered(packed).withColumns(_unpack_facts())
    history = staging.add_order_history(
        repeat(rows) if repeat else rows, window, col("purchase")
    )
    return history.withColumn("addon", staging.is_addon()).withColumns(
        _resolve_contributions()
    )


@cached_expression
def _pack_facts() -> Column:
    packed = lit(0).cast("bigint")
    for index, (name, values) in enumerate(_FACT_VALUES.items()):
        codes = (
            when(col(name) == value, code) for code, value in enumerate(values[1:], 1)
        )
        packed += shiftleft(coalesce(*codes, lit(0)), 2 * index)
    for charge_type, shift in _CHARGE_SHIFTS.items():
        packed += shiftleft(coalesce(charge_type, lit(0)).cast("bigint"), shift)
    return packed


@cached_expression
def _unpack_facts() -> dict[str, Column]:
    def extract_bits(shift: int, width: int) -> Column:
        return shiftright("packed", shift).bitwiseAND((1 << width) - 1).cast("int")

    fields = {
        name: lit(list(values))[extract_bits(2 * index, 2)]
        for index, (name, values) in enumerate(_FACT_VALUES.items())
    }
    charges = {
        charge_type: extract_bits(shift, _BITS_PER_CHARGE)
        for charge_type, shift in _CHARGE_SHIFTS.items()
    }
    return fields | {
        charge_type: when(bits != 0, bits) for charge_type, bits in charges.items()
    }


@cached_expression
def _charge_bits() -> Column:
    return _encode_outcome_bits(counts_as_attempt())


@cached_expression
def _labelled_bits() -> dict[str, Column]:
    try_stage = staging.labelled_try_stage()
    order_type = col("gateway_order_type")
    is_try_auth = enrich.is_auth() & try_stage.isin(
        rules.AUTH_ORIGINAL, rules.AUTH_MODIFIED
    )
    is_main = col("purchase") & (
        staging.labelled_purchase_stage() == rules.CAPTURE_FULL
    )
    charge_bits = col("charge")
    return {
        "auth": when(
            is_try_auth, _encode_outcome_bits(try_stage == rules.AUTH_ORIGINAL)
        ),
        "shipping": when(try_stage == rules.CAPTURE_SHIPPING, charge_bits),
        "buy": when(is_main & (order_type == rules.BUY), charge_bits),
        "sub": when(is_main & (order_type == rules.SUB), charge_bits),
        "untyped": when(is_main & order_type.isNull(), charge_bits),
    }


@cached_expression
def _resolve_contributions() -> dict[str, Column]:
    bits_to_clear = when(
        staging.is_lowered_retry(), _ATTEMPTED * _ALL_METHODS_MASK
    ).otherwise(0)
    is_main = col("purchase") & ~col("addon")
    return {
        "auth": col("auth").bitwiseAND(bitwise_not(bits_to_clear)),
        **{
            charge_type: when(is_main, col(charge_type))
            for charge_type in ("buy", "sub", "untyped")
        },
        "has_auth": enrich.is_auth(),
        "began": col("txn_time"),
        "purchase_began": col("first_purchase_time"),
    }


def _encode_outcome_bits(attempted: Column) -> Column:
    flags = (
        _PRESENT
        + when(attempted, _ATTEMPTED).otherwise(0)
        + when(col("succeeded"), _SUCCESS).otherwise(0)
    )
    return call_function("shiftleft", flags, _BITS_PER_METHOD * col("method_no"))


def aggregate_contributions(
    txn_contributions: DataFrame, *keys: Column | str, **aggregates: Column
) -> DataFrame:
    """Aggregate ``contributions`` by ``keys``. Hot orders are pre-aggregated before the shuffle."""
    order_aggregates = {
        name: agg_func(name) for name, agg_func in ORDER_AGGREGATORS.items()
    }
    return txn_contributions.groupBy(*keys).agg(
        *alias_columns(**order_aggregates, **aggregates)
    )


def split_into_funnels(
    aggregated: DataFrame,
    shop: ShopTables,
    *extra_columns: str,
    funnels: Sequence[rules.Funnel] = rules.FUNNELS,
) -> DataFrame:
    """Convert aggregated orders to ``all_order_funnels`` rows, passing through ``extra_columns``.

    Only the order tables required by ``funnels`` are read.
    """
    if not set(funnels).isdisjoint(PURCHASE_FUNNELS):
        aggregated = aggregated.join(
            subscription_orders(shop.orders), "order_id", "left"
        )
    in_report = lit(True)
    if rules.SUB_FUNNEL in funnels:
        first_attempts = first_attempt_orders(shop.recurring).withColumn(
            "first_attempt", lit(True)
        )
        aggregated = aggregated.join(first_attempts, "order_id", "left")
        in_report = (col("funnel") != rules.SUB_FUNNEL.code) | isnotnull(
            "first_attempt"
        )
    return _explode_funnels(
        aggregated, funnels, *extra_columns, in_report.alias("in_report")
    )


@cached_expression
def _funnel_memberships() -> dict[rules.Funnel, list[Column]]:
    """Return each funnel's bitmask and start time columns for an aggregated order.

    Charges with no gateway order type are SUB if the order has a subscription ``mark``, else BUY.
    """

    def merge_untyped_bits(charge_type: str, condition: Column) -> Column:
        untyped = when(condition, col("untyped"))
        return coalesce(charge_type, lit(0)).bitwiseOR(coalesce(untyped, lit(0)))

    sources = {
        rules.TRY_AUTH_FUNNEL: (col("auth"), "began"),
        rules.TRY_SHIP_FUNNEL: (when(col("has_auth"), col("shipping")), "began"),
        rules.BUY_FUNNEL: (merge_untyped_bits("buy", isnull("mark")), "purchase_began"),
        rules.SUB_FUNNEL: (
            merge_untyped_bits("sub", isnotnull("mark")),
            "purchase_began",
        ),
    }
    return {
        funnel: alias_columns(funnel=lit(funnel.code), bits=bits, start=col(start))
        for funnel, (bits, start) in sources.items()
    }


def _explode_funnels(
    aggregated: DataFrame, funnels: Sequence[rules.Funnel], *extra_columns: Column | str
) -> DataFrame:
    """Explode each aggregated order into one row per funnel with a non-zero bitmask."""
    memberships = explode_rows(_funnel_memberships()[funnel] for funnel in funnels)
    rows = aggregated.select("*", memberships).filter(col("bits") != 0)
    first_date = to_date("start").alias("first_date")
    return rows.select(
        "funnel", "order_id", *extra_columns, first_date, *_outcome_flags()
    )


@cached_expression
def _outcome_flags() -> list[Column]:
    def has_any_bit(mask: int) -> Column:
        return col("bits").bitwiseAND(mask) != 0

    flags = {
        "attempted": has_any_bit(_ATTEMPTED * _ALL_METHODS_MASK),
        "success": has_any_bit(_SUCCESS * _ALL_METHODS_MASK),
    }
    for index, metric in enumerate(rules.METHOD_BY_METRIC):
        shift = _BITS_PER_METHOD * index
        method_used = has_any_bit(_PRESENT << shift)
        flags[f"{metric}_attempted"] = when(
            method_used, has_any_bit(_ATTEMPTED << shift)
        )
        flags[f"{metric}_success"] = when(method_used, has_any_bit(_SUCCESS << shift))
    return alias_columns(**flags)
