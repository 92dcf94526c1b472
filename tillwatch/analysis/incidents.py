"""Incident analysis: decline message spikes, provider outages and root causes of rate drops."""

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    hour,
    struct,
    to_date,
)

from tillwatch import rules
from tillwatch.functions.columns import first_matching_label, alias_columns
from tillwatch.functions.text import normalize_message
from tillwatch.functions.times import hour_start, minutes, time_bucket
from tillwatch.operators import enrich
from tillwatch.operators.attempts import (
    attempt_counts,
    filter_attempts,
    payment_attempts,
)
from tillwatch.operators.counts import sum_over_baseline
from tillwatch.sources.scratch import materialize

ANY = "*"

_SEGMENT_COUNTS = (
    "day_attempts",
    "day_failures",
    "baseline_attempts",
    "baseline_failures",
)
_CAUSES_SCHEMA = pa.schema(
    {"round_no": pa.int32(), "segment": pa.string()}
    | {name: pa.int64() for name in _SEGMENT_COUNTS}
    | {"excess": pa.float64()}
)


def decline_message_spikes(
    gateway: DataFrame, min_declines: int = 3, factor: int = 3
) -> DataFrame:
    """Find days when a decline pattern reaches ``factor`` times its prior-week daily mean."""
    declines = gateway.filter(enrich.is_decline()).dropna(subset=["token", "message"])
    group_cols = alias_columns(
        load_date=to_date("loaded_at"), pattern=normalize_message(col("message"))
    )
    daily_count = col("declines")
    baseline_count = col("baseline_declines")
    return (
        declines.groupBy(*group_cols)
        .agg(count_distinct("token").alias("declines"))
        .withColumn(
            "baseline_declines",
            sum_over_baseline("declines", "pattern", date="load_date"),
        )
        .filter(
            (daily_count >= min_declines)
            & (daily_count * rules.BASELINE_DAYS >= baseline_count * factor)
        )
    )


def provider_outage_windows(
    log: DataFrame, gateway: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Find consecutive hours in which under half of a provider's orders had a successful payment.

    An order can span several hours of an outage, so distinct orders are recounted from the log.
    """
    group_cols = alias_columns(
        provider=enrich.provider(), hour=hour_start(col("txn_time"))
    )
    sums = alias_columns(attempts=F.sum("attempts"), successes=F.sum("successes"))
    order_count = count("*")
    paid_count = count_if(col("successes") > 0)
    row_number = F.row_number().over(Window.partitionBy("provider").orderBy("hour"))
    outage_hours = materialize(
        payment_attempts(log, gateway)
        .groupBy(*group_cols, "order_id")
        .agg(*attempt_counts())
        .groupBy("provider", "hour")
        .agg(
            *sums,
            ((order_count >= min_orders) & (2 * paid_count < order_count)).alias("bad"),
        )
        .filter("bad")
        .withColumn("outage", time_bucket(col("hour"), 60) - row_number)
    )
    affected_orders = (
        filter_attempts(log)
        .withColumn("pmt_method", enrich.method_name(enrich.method_number()))
        .select("order_id", *group_cols)
        .join(outage_hours, ["provider", "hour"])
        .groupBy("provider", "outage")
        .agg(count_distinct("order_id").alias("order_count"))
    )
    time_bounds = alias_columns(
        start_time=F.min("hour"), end_time=F.max("hour") + minutes(60)
    )
    outages = outage_hours.groupBy("provider", "outage").agg(*time_bounds, *sums)
    return outages.join(affected_orders, ["provider", "outage"]).drop("outage")


def drop_root_cause_search(
    log: DataFrame, gateway: DataFrame, day: dt.date, max_segments: int = 5
) -> DataFrame:
    """Find the segments that best explain excess failures on ``day`` relative to the prior week.

    A segment has a value or a wildcard for each of method, type, amount band and six-hour bucket.
    Spark aggregates the attempts into at most 72 cells; the greedy search needs only their counts.
    """
    amount = col("amount")
    failed = ~col("succeeded")
    dimensions = struct(
        "pmt_method",
        col("txn_type").cast("string"),
        first_matching_label(
            {"low": amount < 10, "mid": amount < 100}, otherwise="high"
        ),
        floor(hour("txn_time") / 6).cast("string"),
    )
    on_day = to_date("txn_time") == day
    conditions = (on_day, on_day & failed, ~on_day, ~on_day & failed)
    counts = struct(
        *(count_if(cond).alias(name) for name, cond in zip(_SEGMENT_COUNTS, conditions))
    )
    log = enrich.filter_by_date_range(log, day - dt.timedelta(rules.BASELINE_DAYS), day)
    attempts = payment_attempts(log, gateway)
    cells = {
        tuple(key): row.asDict()
        for key, row in attempts.groupBy(dimensions).agg(counts).collect()
    }

    causes = []
    while len(causes) < max_segments and (worst := _find_worst_segment(cells)):
        segment, totals = worst
        labels = {"round_no": len(causes) + 1, "segment": "|".join(segment)}
        causes.append({**labels, **totals, "excess": float(_excess_failures(totals))})
        cells = {
            cell: counts
            for cell, counts in cells.items()
            if segment not in _enumerate_segments(cell)
        }
    return log.sparkSession.createDataFrame(
        pa.Table.from_pylist(causes, _CAUSES_SCHEMA)
    )


def _enumerate_segments(cell: tuple[str, ...]) -> list[tuple[str, ...]]:
    return list(product(*((value, ANY) for value in cell)))


def _excess_failures(totals: Counter) -> Fraction:
    """Return failures minus those expected at the baseline rate, or 0 if either period is empty."""
    if not totals["baseline_attempts"]:
        return Fraction(0)
    baseline_rate = Fraction(totals["baseline_failures"], totals["baseline_attempts"])
    return totals["day_failures"] - totals["day_attempts"] * baseline_rate


def _find_worst_segment(
    cells: dict[tuple, dict],
) -> tuple[tuple[str, ...], Counter] | None:
    segments = defaultdict(Counter)
    for cell, counts in cells.items():
        for segment in _enumerate_segments(cell):
            segments[segment].update(counts)

    def sort_key(candidate: tuple[tuple[str, ...], Counter]) -> tuple[Fraction, str]:
        segment, totals = candidate
        return -(_excess_failures(totals) ** 2) / totals["day_attempts"], "|".join(
            segment
        )

    return min(
        (item for item in segments.items() if _excess_failures(item[1]) > 0),
        key=sort_key,
        default=None,
    )
