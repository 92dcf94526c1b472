"""Attribute the success rate drop on each red-status day to the causes of its lost orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillwatch import rules
from tillwatch.functions.columns import alias_columns, explode_rows
from tillwatch.functions.rates import RED
from tillwatch.operators import outcomes, staging
from tillwatch.operators.counts import compare_to_baseline, sum_over_baseline, with_rate
from tillwatch.operators.hot_groups import look_up_skewed
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import ShopTables

UNKNOWN = "unknown"

_KINDS = ("auth", "shipping", "buy", "sub", "untyped")


def attempted_orders(shop: ShopTables) -> DataFrame:
    """Return dated, attempted orders per funnel, with the last attempt's ``token`` if lost."""
    sort_cols = (*staging.TIME_ORDER, "token")
    contributions = outcomes.log_contributions(
        shop.log, shop.gateway, staging.is_purchase(), *sort_cols
    )
    last_attempts = (
        F.max(when(isnotnull(k), struct(*sort_cols))).alias(k) for k in _KINDS
    )
    per_order = outcomes.aggregate_contributions(
        contributions, "order_id", last=struct(*last_attempts)
    )
    funnels = outcomes.split_into_funnels(per_order, shop, "last", "mark")
    funnels = outcomes.keep_first_attempts(funnels)

    def latest_including_untyped(kind: str, include_untyped: Column) -> Column:
        return greatest(f"last.{kind}", when(include_untyped, col("last.untyped")))

    last_by_funnel = {
        rules.TRY_AUTH_FUNNEL: col("last.auth"),
        rules.TRY_SHIP_FUNNEL: col("last.shipping"),
        rules.BUY_FUNNEL: latest_including_untyped("buy", isnull("mark")),
        rules.SUB_FUNNEL: latest_including_untyped("sub", isnotnull("mark")),
    }
    last_attempt = coalesce(
        *(when(col("funnel") == f.code, t) for f, t in last_by_funnel.items())
    )
    token = when(~col("success"), last_attempt["token"]).alias("token")
    attempted = funnels.filter(col("attempted") & isnotnull("first_date"))
    return attempted.select("first_date", "funnel", "order_id", "success", token)


def red_day_causes(
    shop: ShopTables, predictions: DataFrame, causes: Sequence[str]
) -> DataFrame:
    """Compute each cause's effect on the overall rate for every day and funnel with red status.

    ``predictions`` maps a ``token`` to its ``predicted_cause``, one of ``causes``; a lost order
    without a prediction is ``unknown``. ``effect_pp`` is the cause's loss rate in the prior week
    minus its loss rate on the day, so the effects sum to the change in the success rate.
    """
    orders = materialize(attempted_orders(shop))
    orders = look_up_skewed(orders, predictions, "token", spread_by="order_id")
    cause = when(~col("success"), coalesce("predicted_cause", lit(UNKNOWN)))
    lost_counts = {name: count_if(cause == name) for name in (*causes, UNKNOWN)}
    daily = orders.groupBy("first_date", "funnel").agg(
        *alias_columns(
            attempts=count("*"), successes=count_if("success"), **lost_counts
        )
    )
    baseline_cols = {
        f"baseline_{name}": sum_over_baseline(name, "funnel")
        for name in ("attempts", *lost_counts)
    }
    red_days = (
        compare_to_baseline(with_rate(daily), "funnel")
        .withColumns(baseline_cols)
        .filter(col("status") == RED)
    )

    attempts = col("attempts")
    baseline_attempts = col("baseline_attempts")
    cause_effects = explode_rows(
        alias_columns(
            cause=lit(name),
            attempts=attempts,
            lost_orders=col(name),
            baseline_attempts=baseline_attempts,
            baseline_lost_orders=col(f"baseline_{name}"),
            effect_pp=100
            * (col(f"baseline_{name}") / baseline_attempts - col(name) / attempts),
        )
        for name in lost_counts
    )
    return red_days.select("first_date", "funnel", cause_effects)
