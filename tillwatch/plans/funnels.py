"""Queries for staged transactions, order outcomes, daily rates and downstream analyses."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analysis import breakdowns, revenue, trends, try_orders
from tillwatch.operators import counts, deep_dive, enrich, outcomes, staging
from tillwatch.sources.tables import read_payments, read_shop, scan_orders
from tillwatch.sources.warehouse import read_shop_for_rates


def _load_order_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.order_funnels(read_shop_for_rates(spark, data_dir))


def classified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transaction log to gateway responses and add outcome, fraud flag and method."""
    return enrich.classified_transactions(*read_payments(spark, data_dir))


def try_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions of TRY orders with their stage and order start dates."""
    return staging.try_transactions(*read_payments(spark, data_dir))


def purchase_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List BUY and SUB receipts, classified as main charges or post-purchase add-ons."""
    log, gateway = read_payments(spark, data_dir)
    return staging.purchase_transactions(log, gateway, scan_orders(spark, data_dir))


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's attempted and paid flags by funnel and method, the basis of all rates."""
    return outcomes.explode_by_method(_load_order_funnels(spark, data_dir))


def buy_sub_order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each BUY and SUB order's main charge outcome, even if it has only dunning retries."""
    return outcomes.with_order_type(
        outcomes.purchase_outcomes(read_shop(spark, data_dir))
    )


def try_order_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TRY order's auth and shipping outcomes for the gateway and PayPal."""
    return deep_dive.try_order_diagnosis(*read_payments(spark, data_dir))


def daily_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and rates for each funnel, overall and by method."""
    return counts.daily_rates(counts.daily_counts(_load_order_funnels(spark, data_dir)))


def daily_traffic_lights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each day's rates against the previous seven days."""
    return counts.grade_daily_rates(daily_funnel_rates(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive yellow and red days into episodes, with duration and severity."""
    return trends.alert_episodes(daily_traffic_lights(spark, data_dir))


def delta_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test drops in overall rates for statistical significance."""
    return trends.delta_significance(daily_funnel_rates(spark, data_dir))


def site_part_traffic_lights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade daily rates per site part to detect drops masked by the shop-wide rate."""
    shop = read_shop(spark, data_dir)
    return trends.site_part_traffic_lights(outcomes.order_funnels(shop), shop.orders)


def rate_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each day's rate change into method mix and within-method effects."""
    return trends.rate_change_attribution(order_outcomes(spark, data_dir))


def rate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each rate's time series into stable segments at its change points."""
    return trends.rate_change_points(daily_funnel_rates(spark, data_dir))


def funnel_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rates for every combination of month, site part and method, with subtotals."""
    shop = read_shop(spark, data_dir)
    return breakdowns.funnel_rate_cube(outcomes.order_funnels(shop), shop.orders)


def fraud_exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the excluded fraud-blocked card orders and recompute the rates with them included."""
    return breakdowns.fraud_exclusion_impact(_load_order_funnels(spark, data_dir))


def funnel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by combination of funnels, to expose TRY receipts leaking into BUY."""
    return breakdowns.funnel_overlap(order_outcomes(spark, data_dir))


def failed_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample fifty failed orders per funnel and method for manual review."""
    return breakdowns.failed_order_sample(order_outcomes(spark, data_dir))


def timezone_attribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare TRY auth metrics by UTC date and by date in the business time zone."""
    funnels = outcomes.try_funnels(*read_payments(spark, data_dir))
    return try_orders.timezone_attribution_shift(funnels)


def try_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion from auth through shipping to capture for weekly TRY cohorts."""
    return try_orders.try_cohort_conversion(*read_payments(spark, data_dir))


def modified_auth_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the declined TRY orders recovered by an auth for a lower amount."""
    return try_orders.modified_auth_recovery(*read_payments(spark, data_dir))


def sub_rates_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subscription success rates by billing attempt count, including dunning retries."""
    log, gateway, orders, recurring = read_shop(spark, data_dir)
    purchases = staging.get_staged_purchases(log, gateway, orders)
    return revenue.sub_rates_by_attempt(purchases, recurring)


def post_purchase_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, successful payments and revenue for post-purchase add-ons."""
    log, gateway = read_payments(spark, data_dir)
    purchases = staging.get_staged_purchases(log, gateway, scan_orders(spark, data_dir))
    return revenue.post_purchase_uptake(purchases)
