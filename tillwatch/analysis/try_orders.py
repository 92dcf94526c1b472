"""Lifecycle analysis of try-before-you-buy (TRY) orders: auth, shipping and final capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    min_by,
    posexplode,
    struct,
    to_date,
    when,
)

from tillwatch import rules
from tillwatch.functions.columns import (
    MONEY_TOTAL,
    any_row,
    first_matching_label,
    alias_columns,
)
from tillwatch.functions.rates import success_rate
from tillwatch.functions.times import to_business_time, week_start
from tillwatch.operators import enrich, staging
from tillwatch.operators.attempts import attempt_window, payment_attempts
from tillwatch.operators.enrich import is_auth, is_receipt
from tillwatch.operators.sliced_window import (
    group_max,
    group_min,
    max_before,
    sum_before,
)
from tillwatch.operators.staging import TIME_ORDER


def try_cohort_conversion(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """Compute weekly TRY cohort conversion through auth, shipping and capture, in time order."""
    candidates = enrich.try_candidates(log).filter(col("order_id").isNotNull())
    window = staging.build_order_window(candidates)
    stage = staging.labelled_try_stage()
    txn_time = col("txn_time")

    def get_success_time(condition: Column) -> Column:
        return when(condition & col("succeeded"), txn_time)

    is_shipping = (stage == rules.CAPTURE_SHIPPING) & (txn_time >= col("authorized_at"))
    is_final_stage = stage.isin(rules.CAPTURE_FOLLOW_UP, rules.FORCE_CAPTURE)
    is_capture = is_final_stage & (txn_time >= col("shipped_at"))
    txns = enrich.classify(candidates, gateway, window.hot_join_keys)
    txns = txns.select(*enrich.CLASSIFIED_COLUMNS)
    txns = window.annotate(txns, authorized_at=group_min(get_success_time(is_auth())))
    txns = window.annotate(txns, shipped_at=group_min(get_success_time(is_shipping)))
    orders = txns.groupBy("order_id", "authorized_at", "shipped_at").agg(
        *alias_columns(
            has_auth=F.max(is_auth()),
            first_date=to_date(F.min(txn_time)),
            captured_on=to_date(F.min(get_success_time(is_capture))),
        )
    )
    aggregations = alias_columns(
        order_count=count("*"),
        authorized=count("authorized_at"),
        shipped=count("shipped_at"),
        captured=count("captured_on"),
        mean_days_to_capture=avg(datediff("captured_on", "first_date")),
    )
    cohorts = orders.filter(col("has_auth") & col("first_date").isNotNull())
    return cohorts.groupBy(week_start(col("first_date")).alias("week_start")).agg(
        *aggregations
    )


def modified_auth_recovery(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """Compute the modified-auth recovery rate of declined TRY orders by method and amount band."""
    candidates = enrich.try_candidates(log).filter(
        is_auth() & col("order_id").isNotNull()
    )
    classified = enrich.classify(candidates, gateway)
    auths = staging.stage_try_rows(classified, staging.build_order_window(candidates))
    is_original = col("stage") == rules.AUTH_ORIGINAL
    is_modified = col("stage") == rules.AUTH_MODIFIED
    sort_key = struct(*TIME_ORDER)
    succeeded = col("succeeded")
    orders = auths.groupBy("order_id").agg(
        *alias_columns(
            declined=any_row(is_original & ~succeeded)
            & ~any_row(is_original & succeeded),
            recovered=any_row(is_modified & succeeded),
            pmt_method=min_by("pmt_method", sort_key),
            asked=F.max("first_auth_amount"),
            lowered_to=min_by("amount", when(is_modified, sort_key)),
        )
    )
    band_conditions = {"none": col("lowered_to").isNull()} | {
        f"to_{percent}": col("lowered_to") * 100 <= col("asked") * percent
        for percent in (25, 50, 75)
    }
    declined_count = count("*")
    recovered_count = count_if("recovered")
    aggregations = alias_columns(
        declined_orders=declined_count,
        recovered_orders=recovered_count,
        recovery_rate=success_rate(recovered_count, declined_count),
    )
    band = first_matching_label(band_conditions, otherwise="above_75").alias("band")
    return orders.filter("declined").groupBy("pmt_method", band).agg(*aggregations)


def auth_capture_match(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """Match paid TRY receipts to the latest prior approved auth and flag uncovered captures."""
    window = attempt_window(log)
    attempts = payment_attempts(log, gateway, window.hot_join_keys).drop("token")
    txns = window.annotate(
        attempts.filter(is_auth() | col("succeeded")),
        has_auth=group_max(is_auth()),
        paid_before=sum_before(when(is_receipt(), col("amount"))),
    )
    approved_auth = when(
        is_auth() & col("succeeded"), struct(*TIME_ORDER, "amount", "paid_before")
    )
    txns = window.annotate(txns, auth=max_before(approved_auth))

    paid_since_auth = col("paid_before") - coalesce("auth.paid_before", lit(0))
    captured_total = (paid_since_auth + col("amount")).cast(MONEY_TOTAL)
    match_columns = alias_columns(
        auth_txn_id=col("auth.txn_id"),
        auth_amount=col("auth.amount"),
        captured_so_far=captured_total,
        uncovered=col("auth").isNull() | (captured_total > col("auth.amount")),
    )
    return txns.filter(is_receipt() & col("has_auth")).select(
        "txn_id", "order_id", "amount", *match_columns
    )


def timezone_attribution_shift(try_funnels: DataFrame) -> DataFrame:
    """Compare TRY auth metrics by UTC date (daily report) and local business date (deep dive)."""
    is_auth_attempt = (col("funnel") == rules.TRY_AUTH_FUNNEL.code) & col("attempted")
    exploded_dates = (
        try_funnels.filter(is_auth_attempt & col("began").isNotNull())
        .withColumn("local_date", to_date(to_business_time(col("began"))))
        .select(
            *alias_columns(
                paid=col("success"), moved=col("first_date") != col("local_date")
            ),
            posexplode(array("first_date", "local_date")).alias("clock", "report_date"),
        )
    )
    is_utc = col("clock") == 0
    is_local = col("clock") == 1
    aggregations = alias_columns(
        utc_orders=count_if(is_utc),
        utc_rate=success_rate(count_if(is_utc & col("paid")), count_if(is_utc)),
        local_orders=count_if(is_local),
        local_rate=success_rate(count_if(is_local & col("paid")), count_if(is_local)),
        moved_orders=count_if(is_utc & col("moved")),
    )
    return exploded_dates.groupBy("report_date").agg(*aggregations)
