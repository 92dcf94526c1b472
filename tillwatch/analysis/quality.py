"""Data quality checks to run on the input tables before relying on the reported rates."""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    to_date,
    when,
    xxhash64,
)

from tillwatch import rules
from tillwatch.functions.columns import (
    all_matching_labels,
    any_row,
    first_matching_label,
    alias_columns,
    explode_rows,
)
from tillwatch.functions.rates import success_rate
from tillwatch.functions.times import minutes
from tillwatch.operators import enrich, keyed
from tillwatch.operators.attempts import (
    filter_attempts,
    response_kind_conditions,
    resolve_outcome,
)
from tillwatch.operators.hot_groups import point, sample_hot_groups


def _union_by_name(*tables: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def source_quality_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, distinct and top-value counts per column with bounded task memory."""
    profiles = [
        _value_counts(values).withColumns(
            {"table_name": lit(name), "column_name": lit(column)}
        )
        for name, table in tables.items()
        for column, values in _split_column_values(table)
    ]

    # Add a zero-count row per column so that empty tables still appear in the result.
    placeholders = (
        profiles[0]
        .sparkSession.range(1, numPartitions=1)
        .select(
            explode_rows(
                alias_columns(
                    table_name=lit(name),
                    column_name=lit(column),
                    filled=lit(False),
                    rows=lit(0),
                )
                for name, table in tables.items()
                for column in table.columns
            )
        )
    )
    rows, is_not_null = col("rows"), col("filled")
    metrics = alias_columns(
        row_count=F.sum(rows),
        null_count=F.sum(when(is_not_null, 0).otherwise(rows)),
        distinct_count=count_if(is_not_null),
        top_count=F.max(when(is_not_null, rows).otherwise(0)),
    )
    return (
        _union_by_name(*profiles, placeholders)
        .groupBy("table_name", "column_name")
        .agg(*metrics)
    )


def _split_column_values(table: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield each column as ``value``, split into disjoint value sets to bound the load per task.

    In a large table, the few hot values are counted in their input partitions. The rest are
    repartitioned first, based on table size. Sampling affects only how the work is distributed.
    """
    row_count = table.count()
    column_dfs = {
        column: table.select(col(column).alias("value")) for column in table.columns
    }
    if row_count < keyed.ROWS_PER_TASK:
        yield from column_dfs.items()
        return
    hot_samples = sample_hot_groups(table, *(point([column]) for column in column_dfs))
    for (column, values), samples in zip(column_dfs.items(), hot_samples):
        is_hot = xxhash64("value").isin(sorted({sample.group for sample in samples}))
        yield column, values.filter(is_hot)
        yield column, keyed.repartition_by_size(
            values.filter(~is_hot), ["value"], row_count
        )


def _value_counts(values: DataFrame) -> DataFrame:
    """Count the ``rows`` for each distinct ``value``."""
    metrics = alias_columns(filled=isnotnull("value"), rows=count("*"))
    return values.groupBy("value").agg(*metrics).drop("value")


def order_key_audit(
    log: DataFrame, orders: DataFrame, recurring: DataFrame
) -> DataFrame:
    """Reconcile the log with both order tables, returning one row per order and ``problem``."""
    combined = _union_by_name(
        log.select("order_id", lit(True).alias("logged")),
        orders.select("order_id", "site_part", lit(True).alias("placed")),
        recurring.select("order_id", "attempts", lit(True).alias("billed")),
    )
    in_log, in_orders, in_recurring = (
        any_row(col(source)) for source in ("logged", "placed", "billed")
    )
    is_subscription = any_row(col("site_part").isin(*rules.SUBSCRIPTION_SITE_PARTS))
    problems = {
        "no_shop_order": ~in_orders,
        "no_transaction": ~in_log,
        "site_part_conflict": F.min("site_part") < F.max("site_part"),
        "marked_not_recurring": is_subscription & ~in_recurring,
        "recurring_not_marked": in_recurring & in_orders & ~is_subscription,
        "no_first_attempt": in_recurring & ~any_row(col("attempts") == 1),
    }
    return (
        combined.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(all_matching_labels(problems).alias("problems"))
        .select("order_id", explode("problems").alias("problem"))
    )


def gateway_reconciliation(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """Return the most severe finding for each token without a consistent 1:1 log/gateway match."""
    combined = _union_by_name(
        log.select("token", "is_successful", lit(True).alias("logged")),
        gateway.select(
            "token",
            enrich.gateway_verdict().alias("verdict"),
            lit(False).alias("logged"),
        ),
    )
    txn_count = count_if("logged")
    response_count = count_if(~col("logged"))
    approved = any_row(col("verdict"))
    declined = any_row(~col("verdict"))
    log_success = col("is_successful")
    findings = {
        "missing_response": response_count == 0,
        "missing_transaction": txn_count == 0,
        "conflicting_responses": approved & declined,
        "no_verdict": ~approved & ~declined,
        "outcome_mismatch": (approved & any_row(~log_success))
        | (declined & any_row(log_success)),
        "shared_token": txn_count > 1,
        "repeated_response": response_count > 1,
    }
    return (
        combined.filter(col("token").isNotNull())
        .groupBy("token")
        .agg(
            *alias_columns(
                finding=first_matching_label(findings),
                txn_count=txn_count,
                response_count=response_count,
            )
        )
        .filter(col("finding").isNotNull())
    )


def late_data_restatement(
    log: DataFrame, gateway: DataFrame, run_hour: int = 6
) -> DataFrame:
    """Compute each day's success rate as of ``run_hour`` UTC the next day, and as of now.

    Both inputs need ``loaded_at``. Both views use the earliest arrival of each response kind.
    """
    response_conditions = response_kind_conditions()
    first_arrivals = gateway.groupBy("token").agg(
        *(
            F.min(when(cond, col("loaded_at"))).alias(kind)
            for kind, cond in response_conditions.items()
        )
    )
    attempts = enrich.join_gateway(filter_attempts(log), first_arrivals)
    deadline = date_add("txn_date", 1).cast("timestamp_ntz") + minutes(60 * run_hour)

    def build_metrics(prefix: str, *arrival_flags: Column) -> list[Column]:
        is_logged, *response_flags = arrival_flags
        total = count_if(is_logged)
        successes = count_if(is_logged & resolve_outcome(*response_flags))
        metrics = {
            "attempts": total,
            "successes": successes,
            "rate": success_rate(successes, total),
        }
        return [metric.alias(f"{prefix}_{name}") for name, metric in metrics.items()]

    arrival_times = [col(name) for name in ("loaded_at", *response_conditions)]
    return (
        attempts.withColumn("txn_date", to_date("txn_time"))
        .withColumn("deadline", deadline)
        .groupBy("txn_date", "pmt_method")
        .agg(
            *build_metrics(
                "early", *(time < col("deadline") for time in arrival_times)
            ),
            *build_metrics("final", *(time.isNotNull() for time in arrival_times)),
        )
    )


def gateway_coverage(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """Count the attempts with a gateway outcome, stage and order type, per day and method.

    Other attempts fall back on the shop's own record and on heuristics, so a drop in coverage
    can shift a rate, or move orders between funnels, without any change in payments.
    """
    gateway_fields = {
        "with_verdict": enrich.gateway_verdict(),
        "with_stage": col("gateway_sub_type"),
        "with_order_type": col("gateway_order_type"),
    }
    token_coverage = gateway.groupBy("token").agg(
        *(
            F.max(field.isNotNull()).alias(name)
            for name, field in gateway_fields.items()
        )
    )
    grouped = enrich.join_gateway(filter_attempts(log), token_coverage).groupBy(
        to_date("txn_time").alias("txn_date"), "pmt_method"
    )
    return grouped.agg(
        *alias_columns(attempts=count("*"), answered=count("with_verdict")),
        *(count_if(name).alias(name) for name in gateway_fields),
    )
