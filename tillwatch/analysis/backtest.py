"""Backtest alerts by comparing each morning's statuses with the settled ones for the same dates.

A morning report only includes retries made by midnight, so later payments can turn its alerts into
false positives. The prior week's baseline already includes its retries, which adds further bias.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.columns import first_matching_label
from tillwatch.functions.rates import NO_DATA, RED, classify_status
from tillwatch.operators import enrich, outcomes, scorecard, staging
from tillwatch.operators.counts import daily_counts, daily_rates, grade_daily_rates
from tillwatch.operators.daily_report import replay_reports
from tillwatch.operators.recent import recent_payments
from tillwatch.sources.tables import ShopTables

_KEY_COLUMNS = ["report_date", "funnel", "metric"]
_GRADE_COLUMNS = ("rate", "baseline", "status")


def alert_backtest(shop: ShopTables) -> DataFrame:
    """Assign a ``verdict`` to each status on every log date. Both sides share one gateway join."""
    payments = recent_payments(shop.log, enrich.prepare_gateway(shop.gateway))
    classified_df = enrich.materialize_classified(payments.rows)
    contributions = outcomes.contributions(
        classified_df, payments.window, staging.is_purchase()
    )
    funnels = outcomes.split_into_funnels(
        outcomes.aggregate_contributions(contributions, "order_id"), shop
    )
    settled_grades = grade_daily_rates(
        daily_rates(daily_counts(outcomes.keep_first_attempts(funnels)))
    )
    return evaluate_alerts(
        replay_reports(shop, classified=classified_df), settled_grades
    )


def evaluate_alerts(reports: DataFrame, settled_grades: DataFrame) -> DataFrame:
    """Grade past daily ``reports`` and compare them with the settled ``grade_daily_rates`` output.

    The verdict is ``ungraded`` if either side has no data, ``confirmed`` if both are red,
    ``false_alarm`` if only the morning status is red, ``missed`` if only the settled status is red,
    and ``quiet`` otherwise.
    """
    periods = reports.withColumn("period", scorecard.short_period_name(col("Period")))
    deltas = scorecard.delta_vs_baseline(
        scorecard.unpivot_report(periods, ["report_date"]), _KEY_COLUMNS
    )

    def prefix_grade_columns(prefix: str, df: DataFrame) -> DataFrame:
        return df.select(
            *_KEY_COLUMNS,
            *(col(name).alias(f"{prefix}_{name}") for name in _GRADE_COLUMNS),
        )

    morning_df = prefix_grade_columns(
        "morning", deltas.withColumn("status", classify_status(col("delta_pp")))
    )
    settled_df = prefix_grade_columns(
        "settled", settled_grades.withColumnRenamed("first_date", "report_date")
    )
    morning_status = col("morning_status")
    settled_status = col("settled_status")
    verdict_conditions = {
        "ungraded": (morning_status == NO_DATA) | (settled_status == NO_DATA),
        "confirmed": (morning_status == RED) & (settled_status == RED),
        "false_alarm": morning_status == RED,
        "missed": settled_status == RED,
    }
    joined_df = morning_df.join(settled_df, _KEY_COLUMNS, "left").fillna(
        {"settled_status": NO_DATA}
    )
    return joined_df.withColumn(
        "verdict", first_matching_label(verdict_conditions, otherwise="quiet")
    )
