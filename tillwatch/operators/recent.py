"""Select the recent transactions that a report joins and sorts, plus minimal earlier history.

Older rows are only needed to exclude TRY orders that started before the reporting range. An index
of order spans provides this without reading those rows. Without the index, a few narrow columns
are scanned across the full history.
"""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tillwatch.functions.columns import alias_columns
from tillwatch.operators import enrich
from tillwatch.operators.keyed import null_safe_join
from tillwatch.operators.sliced_window import SlicedWindow
from tillwatch.operators.staging import build_order_window


class RecentPayments(NamedTuple):
    """Classified ``rows``, their per-order ``window``, and earlier timestamps of those orders."""

    rows: DataFrame
    window: SlicedWindow
    old_starts: DataFrame


def recent_payments(
    log: DataFrame,
    gateway: DataFrame,
    start_date: dt.date | None = None,
    spans: DataFrame | None = None,
) -> RecentPayments:
    """Select and classify the ``try_candidates`` from ``start_date`` on, including undated rows.

    ``spans`` holds the ``order_spans`` of the full log and may also contain stale, shorter spans.
    """
    recent = enrich.filter_by_date_range(
        enrich.try_candidates(log), start_date, None, undated=True
    )
    window = build_order_window(recent)
    if start_date is None:
        prior_starts = recent.select("order_id", "txn_time").filter(lit(False))
    elif spans is None:
        prior_starts = old_starts(log, recent, window, start_date)
    else:
        prior_starts = prior_starts_from_spans(spans, start_date)
    return RecentPayments(
        enrich.classify(recent, gateway, window.hot_join_keys), window, prior_starts
    )


def old_starts(
    log: DataFrame, recent: DataFrame, window: SlicedWindow, start_date: dt.date
) -> DataFrame:
    """Return the order ID and time of candidates before ``start_date`` for orders in ``recent``.

    Spark's runtime filter drops most other rows before the join. The hot orders of ``window`` are
    known to be recent, so they bypass the join.
    """
    prior_txns = enrich.filter_before_date(
        enrich.try_candidates(log), start_date
    ).select("order_id", "txn_time")
    is_hot = window.in_hot_group()
    recent_order_ids = recent.filter(~is_hot).select("order_id")
    return null_safe_join(
        prior_txns.filter(~is_hot), recent_order_ids, ["order_id"], "semi"
    ).union(prior_txns.filter(is_hot))


def prior_starts_from_spans(spans: DataFrame, start_date: dt.date) -> DataFrame:
    """Return the start times of spans that cross ``start_date``, in place of ``old_starts``."""
    active = spans.filter(col("last_date") >= start_date).select("order_id", "began")
    return enrich.filter_before_date(
        active.withColumnRenamed("began", "txn_time"), start_date
    )


def order_spans(log: DataFrame) -> DataFrame:
    """Return the ``began`` time and ``last_date`` of each order with a dated auth or receipt."""
    dated = enrich.filter_by_date_range(enrich.try_candidates(log), None, None)
    bounds = alias_columns(began=col("txn_time"), last_date=to_date("txn_time"))
    return merge_order_spans(dated.select("order_id", *bounds))


def merge_order_spans(spans: DataFrame) -> DataFrame:
    """Merge each order's spans into one covering span, regardless of row order or duplicates."""
    return spans.groupBy("order_id").agg(
        *alias_columns(began=F.min("began"), last_date=F.max("last_date"))
    )
