"""Column expressions for success rates, deltas from baseline and status classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, lit, when

from tillwatch import rules

RED = "red"
YELLOW = "yellow"
GREEN = "green"
NO_DATA = "no_data"


def success_rate(successes: Column, attempts: Column) -> Column:
    """Return the success percentage rounded half up to two decimals, or null with no attempts.

    Uses integer arithmetic because doubles can round exact ties such as 23/4000 either way.
    """
    numerator = successes.cast("bigint") * 20000 + attempts
    denominator = when(attempts > 0, attempts.cast("bigint") * 2)
    return call_function("div", numerator, denominator) / 100.0


def delta_pp(rate: Column, baseline: Column) -> Column:
    """Return the change in percentage points, rounded so that 63.99 - 66.99 is exactly -3."""
    return F.round(rate - baseline, 2)


def classify_status(delta: Column) -> Column:
    """Map a delta from baseline to a traffic-light status."""
    return (
        when(delta.isNull(), NO_DATA)
        .when(delta <= rules.RED_THRESHOLD_PP, RED)
        .when(delta <= rules.YELLOW_THRESHOLD_PP, YELLOW)
        .otherwise(GREEN)
    )


def classify_trend(delta: Column) -> Column:
    """Classify a funnel's overall trend, an early warning that is red before status is yellow."""
    return (
        when(delta.isNull(), NO_DATA)
        .when(delta < rules.FALLING_THRESHOLD_PP, RED)
        .otherwise(GREEN)
    )


def format_rate(rate: Column) -> Column:
    """Format a rate for the scorecard, e.g. ``79.2%``."""
    return concat(call_function("format_number", rate, lit("0.0")), lit("%"))


def delta_text(delta: Column) -> Column:
    """Format a delta for the scorecard, e.g. ``+0.4pp``."""
    return concat(call_function("format_number", delta, lit("+0.0;-0.0")), lit("pp"))
