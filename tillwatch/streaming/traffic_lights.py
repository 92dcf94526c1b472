"""Maintain daily funnel grades, updating the days affected by payment retries or late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillwatch.functions.columns import is_true
from tillwatch.operators import enrich
from tillwatch.operators.counts import daily_counts, daily_rates, grade_daily_rates
from tillwatch.operators.narrowing import semi_join_on_keys
from tillwatch.operators.orders import prefilter_order_tables
from tillwatch.operators.outcomes import (
    contributions,
    aggregate_contributions,
    keep_first_attempts,
    split_into_funnels,
)
from tillwatch.operators.sliced_window import SlicedWindow, max_before, min_after
from tillwatch.operators.staging import (
    TIME_ORDER,
    is_purchase,
    labelled_try_stage,
    build_order_window,
)
from tillwatch.sources.schemas import TRANSACTIONS
from tillwatch.sources.scratch import checkpoint
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import read_shop, stream_table
from tillwatch.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    update_running_totals,
    append_batch,
    batch_label,
    run_stream,
)


def filter_outcome_candidates(classified: DataFrame) -> DataFrame:
    """Drop rows that cannot affect their order's outcome, regardless of future data.

    Among rows that differ only in time and amount, the stage rules only ever prefer an earlier,
    larger row or a later, smaller one. A row is therefore redundant if an earlier amount is at
    least as large and a later amount is at least as small. The same filter applies to orders of
    any size and reduces a hot order to a few rows per batch.
    """
    staged_df = classified.withColumns(
        {"stage": labelled_try_stage(), "undated": isnull("txn_time")}
    )
    partition_cols = [
        name for name in staged_df.columns if name not in (*TIME_ORDER, "amount")
    ]
    amount = col("amount")
    annotated_df = SlicedWindow(staged_df, partition_cols, TIME_ORDER).annotate(
        staged_df, most_before=max_before(amount), least_after=min_after(amount)
    )
    is_redundant = (col("most_before") >= amount) & (col("least_after") <= amount)
    return annotated_df.filter(~is_true(is_redundant)).select(*classified.columns)


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Recompute the grades after each micro-batch and return the stored result.

    Classified rows are persisted because one new row can change the stages of its entire order.
    Each batch recomputes only the affected orders and applies the delta to the daily counts.
    """
    job_dir = f"{output_dir}/traffic_lights"
    outcomes_table = StoredTable(spark, f"{job_dir}/outcomes", ["funnel", "order_id"])
    counts_table = StoredTable(spark, f"{job_dir}/counts", ["first_date", "funnel"])
    grades_table = StoredTable(
        spark, f"{job_dir}/grades", ["first_date", "funnel", "metric"]
    )
    shop = read_shop(spark, data_dir)

    def update_grades(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = enrich.classify(
            batch_df, enrich.prefilter_responses(batch_df, shop.gateway)
        )
        candidates_df = filter_outcome_candidates(
            checkpoint(classified_df.select(*enrich.CLASSIFIED_COLUMNS, "method_no"))
        )
        history_df = append_batch(
            candidates_df, batch_id, f"{job_dir}/transactions", sort_by="order_id"
        )
        affected_ids_df = batch_df.select("order_id")
        if batch_id > 0:
            history_df = checkpoint(
                semi_join_on_keys(history_df, affected_ids_df, spread_by="txn_id")
            )
        orders_df = aggregate_contributions(
            contributions(history_df, build_order_window(history_df), is_purchase()),
            "order_id",
        )
        funnels_df = split_into_funnels(
            orders_df, prefilter_order_tables(shop, affected_ids_df)
        )
        after_df = checkpoint(keep_first_attempts(funnels_df))
        before_df = outcomes_table.rows_matching(affected_ids_df, like=after_df)

        # Update the counts first, because the delta cannot be computed once outcomes are merged.
        update_running_totals(
            counts_table, batch_id, daily_counts(after_df), daily_counts(before_df)
        )
        outcomes_table.swap(before_df, after_df, batch_label(batch_id))
        grades_table.replace(
            grade_daily_rates(daily_rates(counts_table.read())), batch_label(batch_id)
        )

    log_stream = enrich.try_candidates(
        stream_table(spark, data_dir, TRANSACTIONS, pace.files_per_batch)
    )
    run_stream(log_stream.writeStream.foreachBatch(update_grades), job_dir, pace)
    return grades_table.read()
