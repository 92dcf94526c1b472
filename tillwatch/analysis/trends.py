"""Trend analysis of daily funnel rates: alert episodes, z-tests, attribution and change points."""

from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillwatch import rules
from tillwatch.functions.columns import is_true, alias_columns, explode_rows
from tillwatch.functions.rates import RED, YELLOW
from tillwatch.operators.counts import compare_to_baseline, sum_over_baseline, with_rate
from tillwatch.operators.orders import site_parts


def alert_episodes(grades: DataFrame) -> DataFrame:
    """Aggregate consecutive yellow and red days from ``grade_daily_rates`` into episodes."""
    window = Window.partitionBy("funnel", "metric").orderBy("first_date")
    worst_day = F.min(struct("delta_pp", "first_date"))
    aggregations = alias_columns(
        start_date=F.min("first_date"),
        end_date=F.max("first_date"),
        day_count=count("*").cast("int"),
        red_days=count_if(col("status") == RED).cast("int"),
        worst_delta_pp=worst_day["delta_pp"],
        worst_date=worst_day["first_date"],
        attempts=F.sum("attempts"),
    )
    return (
        grades.filter(col("status").isin(RED, YELLOW))
        .withColumn("episode", unix_date("first_date") - row_number().over(window))
        .groupBy("funnel", "metric", "episode")
        .agg(*aggregations)
        .drop("episode")
    )


def delta_significance(rates: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Test each day's overall rate against the prior week with a pooled two-proportion z-test."""
    daily = rates.filter(col("metric") == rules.OVERALL).select(
        "first_date",
        "funnel",
        "attempts",
        "successes",
        sum_over_baseline("attempts", "funnel").alias("baseline_attempts"),
        sum_over_baseline("successes", "funnel").alias("baseline_successes"),
    )
    attempts = col("attempts")
    successes = col("successes")
    baseline_attempts = col("baseline_attempts")
    baseline_successes = col("baseline_successes")
    pooled_rate = (successes + baseline_successes) / (attempts + baseline_attempts)
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / baseline_attempts + 1 / attempts)
    )
    rate_delta = successes / attempts - baseline_successes / baseline_attempts
    z_score = when(
        (attempts > 0) & (baseline_attempts > 0), try_divide(rate_delta, std_error)
    )
    return daily.withColumns(
        {"z_score": z_score, "significant_drop": is_true(z_score < -critical_z)}
    )


def site_part_traffic_lights(funnels: DataFrame, orders: DataFrame) -> DataFrame:
    """Grade each funnel's overall rate by ``site_part``, treating null as its own group."""
    joined = funnels.dropna(subset="first_date").join(
        site_parts(orders), "order_id", "left"
    )
    is_success = col("attempted") & col("success")
    daily = joined.groupBy("first_date", "funnel", "site_part").agg(
        *alias_columns(attempts=count_if("attempted"), successes=count_if(is_success))
    )
    return compare_to_baseline(with_rate(daily), "funnel", "site_part").drop(
        "successes"
    )


def rate_change_attribution(outcomes: DataFrame) -> DataFrame:
    """Decompose each day's change from the prior week into mix and rate effects per method.

    Each effect is weighted by the other quantity's midpoint, so the effects sum to the change.
    """
    counts = {"all_rows": count("*")}
    for metric, method in rules.METHOD_BY_METRIC.items():
        matches_method = col("pmt_method") == method
        counts[f"{metric}_rows"] = count_if(matches_method)
        counts[f"{metric}_paid"] = count_if(matches_method & col("success"))
    daily = (
        outcomes.filter(col("attempted") & col("first_date").isNotNull())
        .groupBy("first_date", "funnel")
        .agg(*alias_columns(**counts))
        .withColumns(
            {f"past_{name}": sum_over_baseline(name, "funnel") for name in counts}
        )
        .filter(col("past_all_rows") > 0)
    )

    def build_effect_columns(metric: str) -> list[Column]:
        share, prior_share = (
            try_divide(f"{prefix}{metric}_rows", f"{prefix}all_rows")
            for prefix in ("", "past_")
        )
        raw_rate, raw_prior_rate = (
            try_divide(f"{prefix}{metric}_paid", f"{prefix}{metric}_rows")
            for prefix in ("", "past_")
        )
        rate = coalesce(raw_rate, raw_prior_rate)
        prior_rate = coalesce(raw_prior_rate, raw_rate)
        return alias_columns(
            pmt_method=lit(rules.METHOD_BY_METRIC[metric]),
            mix_pp=100 * (share - prior_share) * (prior_rate + rate) / 2,
            rate_pp=100 * (rate - prior_rate) * (prior_share + share) / 2,
        )

    method_effects = explode_rows(map(build_effect_columns, rules.METHOD_BY_METRIC))
    return daily.select("first_date", "funnel", method_effects).dropna(subset="mix_pp")


def rate_change_points(
    rates: DataFrame,
    min_days: int = 3,
    min_gain: Fraction = Fraction(1, 2),
    min_shift: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Split each ``daily_rates`` series into stable-rate segments using binary segmentation.

    A series has one row per day and is segmented in a single task. Gains are exact fractions, so
    ties between split points always resolve to the earlier one.
    """

    def segment_series(series: pa.Table) -> pa.Table:
        daily = series.sort_by("first_date").to_pydict()
        cum_attempts = [0, *accumulate(daily["attempts"])]
        cum_successes = [0, *accumulate(daily["successes"])]

        def compute_shift(start: int, cut: int, end: int) -> Fraction:
            left_rate = Fraction(
                cum_successes[cut] - cum_successes[start],
                cum_attempts[cut] - cum_attempts[start],
            )
            return abs(
                left_rate
                - Fraction(
                    cum_successes[end] - cum_successes[cut],
                    cum_attempts[end] - cum_attempts[cut],
                )
            )

        def compute_gain(start: int, cut: int, end: int) -> Fraction:
            n_left = cum_attempts[cut] - cum_attempts[start]
            n_right = cum_attempts[end] - cum_attempts[cut]
            return (
                Fraction(n_left * n_right, n_left + n_right)
                * compute_shift(start, cut, end) ** 2
            )

        pending, segments = [(0, series.num_rows)], []
        while pending:
            start, end = pending.pop()
            splits = [
                (start, cut, end) for cut in range(start + min_days, end - min_days + 1)
            ]
            best = max(splits, key=lambda split: compute_gain(*split), default=None)
            if (
                best
                and compute_gain(*best) > min_gain
                and compute_shift(*best) >= min_shift
            ):
                pending += [best[:2], best[1:]]
                continue
            segments.append(
                {
                    "funnel": daily["funnel"][0],
                    "metric": daily["metric"][0],
                    "start_date": daily["first_date"][start],
                    "end_date": daily["first_date"][end - 1],
                    "attempts": cum_attempts[end] - cum_attempts[start],
                    "successes": cum_successes[end] - cum_successes[start],
                }
            )
        return pa.Table.from_pylist(segments)

    schema = (
        "funnel string, metric string, start_date date, end_date date, "
        "attempts bigint, successes bigint"
    )
    series = rates.filter(col("attempts") > 0).groupBy("funnel", "metric")
    return with_rate(series.applyInArrow(segment_series, schema))
