"""General column helpers for null-safe flags, monetary amounts and labels."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    when,
)

MONEY_TOTAL = "decimal(28,2)"

# Memoizes functions that return large expressions. Building each node requires a JVM call, and
# the result is not bound to any data or session, so every plan in the process can reuse it.
cached_expression = cache


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def any_row(condition: Column) -> Column:
    """Return whether any row in the group meets ``condition``. Unlike ``bool_or``, null is false."""
    return F.max(is_true(condition))


def sum_money(amount: Column) -> Column:
    """Sum the non-null amounts in the group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*labels, lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in input order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def band(value: Column, thresholds: Sequence[float]) -> Column:
    """Return the bucket index: the count of ascending ``thresholds`` <= ``value``, null if null."""
    return sum((value >= threshold).cast("int") for threshold in thresholds)


def magnitude(value: Column, base: int) -> Column:
    """Return the log-scale bucket ``floor(log(base, value)) + 1``; 0 below 1 and null if null."""
    # The epsilon keeps exact powers in the right bucket when the floating-point log rounds down.
    return when(value < 1, 0).otherwise(floor(log(float(base), value) + 1e-9) + 1)


def clamp(value: Column, lower_bound: Column, upper_bound: Column) -> Column:
    """Clamp ``value`` to the given inclusive bounds."""
    return least(greatest(value, lower_bound), upper_bound)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Sequence[Column]]) -> Column:
    """Explode each input row into one row per list of aliased columns, for use in ``select``."""
    return inline(array(*(struct(*columns) for columns in rows)))
