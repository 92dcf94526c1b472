"""Build the daily success rate report (four funnels, four periods) for one or more dates."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lead,
    lit,
    to_date,
    trunc,
    when,
)

from tillwatch import rules
from tillwatch.functions.columns import cached_expression, alias_columns, explode_rows
from tillwatch.functions.rates import success_rate
from tillwatch.operators import enrich, outcomes, staging
from tillwatch.operators.counts import daily_counts, order_counts
from tillwatch.operators.keyed import repartition_by_size
from tillwatch.operators.periods import (
    comparison_periods,
    logged_dates,
    aggregate_by_period,
    period_bounds,
    periods_as_of,
    previous_month_start,
    tag_periods,
)
from tillwatch.operators.recent import (
    RecentPayments,
    prior_starts_from_spans,
    old_starts,
    recent_payments,
)
from tillwatch.sources.schemas import REPORT_MEASURES
from tillwatch.sources.tables import ShopTables


def daily_funnel_report(
    shop: ShopTables,
    as_of: dt.date,
    funnels: Sequence[rules.Funnel] = rules.FUNNELS,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Return one row per period with each funnel's attempted orders and success rates.

    An order counts in every period that contains its first date. The TRY funnels use the full
    log, so a retry made today changes yesterday's rate; BUY and SUB use only the reporting range.
    Funnels not listed in ``funnels`` are null, and inputs that only they need are not read.
    Passing the log's ``order_spans`` also avoids scanning rows before the reporting range.
    """
    return build_report_from_funnels(
        reported_funnels(shop, as_of, funnels, spans), as_of
    )


def build_report_from_funnels(funnel_df: DataFrame, as_of: dt.date) -> DataFrame:
    """Build the four report rows for ``as_of`` from the output of ``reported_funnels``."""
    periods = periods_as_of(funnel_df.sparkSession, as_of)
    return _assemble_report(tag_periods(daily_counts(funnel_df), periods)).drop(
        "report_date"
    )


def reported_funnels(
    shop: ShopTables,
    as_of: dt.date,
    funnels: Sequence[rules.Funnel] = rules.FUNNELS,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Return the ``order_funnels`` rows in the reporting range for ``as_of``."""
    bounds = period_bounds(as_of)
    if outcomes.includes_try(funnels):
        recent = recent_payments(shop.log, shop.gateway, bounds[0], spans)
    else:
        recent = recent_payments(
            enrich.purchase_candidates(shop.log, bounds), shop.gateway
        )
    return build_funnels_from_recent(recent, shop, as_of, funnels)


def build_funnels_from_recent(
    recent: RecentPayments,
    shop: ShopTables,
    as_of: dt.date,
    funnels: Sequence[rules.Funnel],
) -> DataFrame:
    """Compute ``reported_funnels`` from payments going back at least to the first reported day."""
    bounds = period_bounds(as_of)
    contributions = outcomes.contributions(
        recent.rows, recent.window, staging.is_purchase(bounds)
    )
    contributions = _with_prior_starts(
        contributions.select("order_id", *outcomes.ORDER_AGGREGATORS), recent.old_starts
    )

    started_in_range = to_date("began").between(*bounds) | isnotnull("purchase_began")
    orders = outcomes.aggregate_contributions(contributions, "order_id").filter(
        started_in_range
    )
    rows = outcomes.keep_first_attempts(
        outcomes.split_into_funnels(orders, shop, funnels=funnels)
    )
    return rows.filter(col("first_date").between(*bounds))


def _with_prior_starts(contributions: DataFrame, prior_starts: DataFrame) -> DataFrame:
    start_times = prior_starts.withColumnRenamed("txn_time", "began")
    return contributions.unionByName(start_times, allowMissingColumns=True)


def _assemble_report(tagged_counts: DataFrame) -> DataFrame:
    """Aggregate counts labelled by ``tag_periods`` into one report row per period."""
    report = aggregate_by_period(tagged_counts, *_measures())
    return report.select("report_date", col("period").alias("Period"), *REPORT_MEASURES)


@cached_expression
def _measures() -> list[Column]:
    measures = {}
    for funnel in rules.FUNNELS:
        in_funnel = col("funnel") == funnel.code
        totals = {name: F.sum(when(in_funnel, col(name))) for name in order_counts()}
        measures[f"{funnel.code}_Total"] = totals["Overall_attempts"]
        for metric in rules.METRICS:
            rate = success_rate(
                totals[f"{metric}_successes"], totals[f"{metric}_attempts"]
            )
            measures[f"{funnel.code}_{metric}"] = rate
    return alias_columns(**measures)


def replay_reports(
    shop: ShopTables,
    start_date: dt.date | None = None,
    classified: DataFrame | None = None,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Backfill the report as of the end of each logged date, optionally from ``start_date`` on.

    All dates are computed in one pass. A row's stage depends only on earlier rows, so an order
    changes only on days when it has rows, and each report sums the deltas up to its date.
    Pass the log's already ``classified`` candidates to skip the gateway join, and the log's
    ``order_spans`` to avoid scanning dates before the first report's range.
    """
    dates = logged_dates(shop.log)
    lookback_start = None
    if start_date:
        dates = logged_dates(enrich.filter_by_date_range(shop.log, start_date, None))
        lookback_start, _ = period_bounds(start_date + dt.timedelta(days=1))
    deltas = _compute_count_deltas(
        _build_funnel_history(shop, lookback_start, classified, spans)
    )
    tagged_deltas = tag_periods(deltas, comparison_periods(dates))
    report_date = col("report_date")
    seen_from = col("seen_from")
    matches_lookback = seen_from.isNull() | (
        seen_from == previous_month_start(report_date)
    )
    is_effective = matches_lookback & (col("changed_on") <= report_date)
    return _assemble_report(
        tagged_deltas.withColumn("funnel", when(is_effective, col("funnel")))
    )


def _build_funnel_history(
    shop: ShopTables,
    lookback_start: dt.date | None,
    classified: DataFrame | None,
    spans: DataFrame | None,
) -> DataFrame:
    """Build ``order_funnels`` versions per lookback range, each valid for ``[since, until)``."""
    recent = enrich.filter_by_date_range(
        enrich.try_candidates(shop.log), lookback_start, None
    )
    order_window = staging.build_order_window(recent)
    window = order_window.subdivided("seen_from")
    if classified is None:
        gateway = (
            shop.gateway if lookback_start else enrich.prepare_gateway(shop.gateway)
        )
        classified = enrich.classify(recent, gateway, window.hot_join_keys)
    filtered = enrich.filter_by_date_range(classified, lookback_start, None)
    contributions = outcomes.contributions(
        filtered, window, staging.is_purchase(), repeat=_explode_by_view
    )
    contributions = contributions.filter(col("purchase") | staging.in_try_order())

    # Pre-aggregate within partitions so even a skewed order shuffles one row per slice and day.
    since = to_date("began").alias("since")
    contributions = outcomes.aggregate_contributions(
        contributions, *window.partition_columns, since
    )
    contributions = contributions.select(*window.keys, *outcomes.ORDER_AGGREGATORS)
    if lookback_start:
        if spans is None:
            prior_starts = old_starts(shop.log, recent, order_window, lookback_start)
        else:
            prior_starts = prior_starts_from_spans(spans, lookback_start)
        earliest_starts = prior_starts.groupBy("order_id").agg(
            F.min("txn_time").alias("txn_time")
        )
        contributions = _with_prior_starts(contributions, earliest_starts)

    # The aggregation, cumulative window and order table joins all reuse one shuffle on order_id.
    daily = outcomes.aggregate_contributions(
        repartition_by_size(contributions, ["order_id"], window.row_count),
        *window.keys,
        since,
    )
    cumulative_window = Window.partitionBy(*window.keys).orderBy("since")
    states = daily.withColumns(
        {
            name: agg_fn(name).over(cumulative_window)
            for name, agg_fn in outcomes.ORDER_AGGREGATORS.items()
        }
        | {"until": lead("since").over(cumulative_window)}
    )
    funnel_df = outcomes.split_into_funnels(states, shop, "seen_from", "since", "until")
    return outcomes.keep_first_attempts(funnel_df)


def _explode_by_view(rows: DataFrame) -> DataFrame:
    """Explode each row into one copy per applicable lookback start date, ``seen_from``.

    Null denotes the full history used by the TRY funnels. A purchase appears in reports for its
    own month and the next, each of which looks back to the start of its previous month.
    """
    txn_date = to_date("txn_time")
    unbounded = lit(None).cast("date")
    purchase_lookbacks = array(
        unbounded, previous_month_start(txn_date), trunc(txn_date, "month")
    )
    lookbacks = when(col("purchase"), purchase_lookbacks).otherwise(array(unbounded))
    exploded = rows.withColumn("seen_from", explode(lookbacks))
    return exploded.withColumn("purchase", isnotnull("seen_from"))


def _compute_count_deltas(states: DataFrame) -> DataFrame:
    """Compute the net change in ``order_counts`` per ``first_date`` and ``changed_on`` date."""
    change_events = explode_rows(
        alias_columns(changed_on=col(date_col), sign=lit(sign))
        for date_col, sign in (("since", 1), ("until", -1))
    )
    in_reporting_range = previous_month_start(col("changed_on")) <= col("first_date")
    deltas = {
        name: F.sum(when(predicate, col("sign")).otherwise(0))
        for name, predicate in order_counts().items()
    }
    return (
        states.select("*", change_events)
        .filter(in_reporting_range)
        .groupBy("seen_from", "funnel", "first_date", "changed_on")
        .agg(*alias_columns(**deltas))
    )
