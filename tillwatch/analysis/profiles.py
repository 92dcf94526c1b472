"""Baseline success profiles of payment attempts: by hour, by amount and at a fixed traffic mix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    hour,
    lit,
    sequence,
    sort_array,
    struct,
    to_date,
    transform,
    weekday,
)

from tillwatch.functions.columns import array_sum, band, alias_columns
from tillwatch.functions.times import to_business_time, week_start
from tillwatch.operators.attempts import attempt_counts, fraud_failure_count
from tillwatch.operators.counts import with_rate
from tillwatch.operators.ranks import rank_values

MIX_AMOUNT_LIMITS = (10, 50, 100)
MIX_DIMENSIONS = ("pmt_method", "amount_band", "txn_type")


def hourly_success_profile(attempts: DataFrame) -> DataFrame:
    """Compute attempts, distinct orders and success rate by weekday and hour in business time."""
    local_time = to_business_time(col("txn_time"))
    group_cols = ["local_weekday", "local_hour", "txn_type", "pmt_method"]
    per_order = (
        attempts.withColumns(
            {"local_weekday": weekday(local_time) + 1, "local_hour": hour(local_time)}
        )
        .groupBy(*group_cols, "order_id")
        .agg(*attempt_counts())
    )
    metrics = alias_columns(
        attempts=F.sum("attempts"), order_count=count("*"), successes=F.sum("successes")
    )
    return with_rate(per_order.groupBy(*group_cols).agg(*metrics))


def amount_decile_rates(attempts: DataFrame) -> DataFrame:
    """Compute success rate and fraud failures by exact amount decile. Ties share a decile."""
    successes = count_if("succeeded").alias("successes")
    amounts = rank_values(
        attempts, ["txn_type"], "amount", successes, fraud_failure_count()
    )
    decile = call_function("div", 10 * col("rows_below"), "group_rows") + 1
    metrics = alias_columns(
        min_amount=F.min("amount"),
        max_amount=F.max("amount"),
        attempts=F.sum("rows"),
        successes=F.sum("successes"),
        fraud_failures=F.sum("fraud_failures"),
    )
    return with_rate(
        amounts.groupBy("txn_type", decile.cast("int").alias("decile")).agg(*metrics)
    )


def mix_adjusted_rate(attempts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute weekly success rates, raw and raked to the long-run mix of ``MIX_DIMENSIONS``.

    Attempts with the same dimension values share a weight, so raking (iterative proportional
    fitting) runs on at most 24 cells per week. Targets are counts rather than proportions; the
    common factor cancels in the rate.
    """
    week = week_start(to_date("txn_time")).alias("week_start")
    cells = (
        attempts.withColumn("amount_band", band(col("amount"), MIX_AMOUNT_LIMITS))
        .groupBy(week, *MIX_DIMENSIONS)
        .agg(*attempt_counts())
    )
    cell_fields = alias_columns(
        traits=array(*(col(dim).cast("string") for dim in MIX_DIMENSIONS)),
        targets=array(
            *(F.sum("attempts").over(Window.partitionBy(dim)) for dim in MIX_DIMENSIONS)
        ),
        weight=col("attempts").cast("double"),
        success_share=col("successes") / col("attempts"),
    )
    weekly = (
        cells.withColumn("cell", struct(*cell_fields))
        .groupBy("week_start")
        .agg(
            *alias_columns(
                attempts=F.sum("attempts"),
                raw_rate=100 * F.sum("successes") / F.sum("attempts"),
                cells=sort_array(collect_list("cell")),
            )
        )
    )
    dim_indices = flatten(
        array_repeat(sequence(lit(0), lit(len(MIX_DIMENSIONS) - 1)), iterations)
    )
    adjusted_rate = aggregate(dim_indices, col("cells"), _rake, _weighted_rate)
    return weekly.withColumn("adjusted_rate", adjusted_rate).drop("cells")


def _rake(cells: Column, trait: Column) -> Column:
    """Scale cell weights to match the marginal targets of the dimension at index ``trait``."""

    def scale_weight(cell: Column) -> Column:
        matching_cells = F.filter(
            cells, lambda other: other["traits"][trait] == cell["traits"][trait]
        )
        factor = cell["targets"][trait] / array_sum(matching_cells["weight"])
        return cell.withField("weight", cell["weight"] * factor)

    return transform(cells, scale_weight)


def _weighted_rate(cells: Column) -> Column:
    weighted_successes = transform(
        cells, lambda cell: cell["weight"] * cell["success_share"]
    )
    return 100 * array_sum(weighted_successes) / array_sum(cells["weight"])
