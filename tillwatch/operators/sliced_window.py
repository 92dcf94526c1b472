"""Exact window functions that handle skewed partition keys.

``Window.partitionBy("order_id")`` sends a whole order to one task, and a house order can hold a
third of the log. A ``SlicedWindow`` first takes a small sample to detect hot (oversized) groups.
Each one is range-partitioned into slices, using its sampled rows as boundaries, and the window runs
per slice. Contributions from the rest of the group come from one partial aggregate row per slice.

Sampling only affects partitioning, never the results. If there are no hot groups, the plan is a
regular window.
"""

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    first,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillwatch.operators.hot_groups import (
    JSON_TIMESTAMP_OPTIONS,
    non_null_key_hashes,
    point,
    sample_groups,
)
from tillwatch.operators.keyed import repartition_by_size, null_safe_join
from tillwatch.sources.scratch import COMPACT_CODEC, materialize

SLICE_COLUMN = "_slice"

_UNSLICED = -1


@dataclass(frozen=True)
class Measure:
    """A window function split into four steps so that it can be computed per slice.

    ``within_slice`` evaluates the function over one slice. ``slice_summary`` computes a slice's
    partial aggregate, given the sort key, and ``across_slices`` merges the partial aggregates for
    each slice. ``combine`` merges the within-slice (``near``) and cross-slice (``far``) results
    into the row's final value.
    """

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    skips_ties: bool = False
    backwards: bool = False

    def skipping_ties(self) -> "Measure":
        """Return a copy of this look-back measure that excludes rows tied with the current row."""
        return replace(self, skips_ties=True)

    def along(
        self, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        """Build the window spec, sorted descending if ``backwards`` is set."""
        direction = desc if self.backwards else asc
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))


def _group_measure(value: Column, agg_func: Callable) -> Measure:
    def aggregate_over(column: Column, window: WindowSpec) -> Column:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return agg_func(column).over(full_frame)

    # The cross-slice aggregate already includes the current row's slice.
    return Measure(
        partial(aggregate_over, value),
        lambda _: agg_func(value),
        aggregate_over,
        lambda near, far: coalesce(far, near),
    )


def _cumulative_measure(
    value: Column, agg_func: Callable, combine: Callable
) -> Measure:
    def aggregate_over(column: Column, window: WindowSpec) -> Column:
        return agg_func(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return Measure(
        partial(aggregate_over, value),
        lambda _: agg_func(value),
        aggregate_over,
        combine,
    )


def _offset_measure(
    value: Column, offset_func: Callable, boundary_agg: Callable
) -> Measure:
    # Wrap in a struct to distinguish a null value from a missing adjacent row in this slice.
    wrapped = struct(value.alias("value"))
    return Measure(
        lambda window: offset_func(wrapped).over(window),
        lambda sort_key: boundary_agg(wrapped, sort_key),
        lambda summary, window: offset_func(summary).over(window),
        lambda near, far: coalesce(near, far)["value"],
    )


def group_min(value: Column) -> Measure:
    """Compute the minimum over the row's group."""
    return _group_measure(value, F.min)


def group_max(value: Column) -> Measure:
    """Compute the maximum over the row's group."""
    return _group_measure(value, F.max)


def group_sum(value: Column) -> Measure:
    """Compute the sum over the row's group."""
    return _group_measure(value, F.sum)


def group_first(value: Column) -> Measure:
    """Get the first non-null value in the row's group."""
    measure = _group_measure(value, partial(first, ignorenulls=True))
    return replace(
        measure,
        slice_summary=lambda sort_key: min_by(value, when(value.isNotNull(), sort_key)),
    )


def max_before(value: Column) -> Measure:
    """Compute the maximum over the preceding rows, or null if there are none."""
    return _cumulative_measure(value, F.max, greatest)


def min_after(value: Column) -> Measure:
    """Compute the minimum over the following rows, or null if there are none."""
    return replace(_cumulative_measure(value, F.min, least), backwards=True)


def sum_before(value: Column) -> Measure:
    """Compute the sum over the preceding rows, or 0 if there are none."""
    return _cumulative_measure(value, F.sum, _null_safe_add)


def lag_value(value: Column) -> Measure:
    """Get the value from the previous row."""
    return _offset_measure(value, lag, max_by)


def lead_value(value: Column) -> Measure:
    """Get the value from the next row."""
    return _offset_measure(value, lead, min_by)


def _null_safe_add(near: Column, far: Column) -> Column:
    return coalesce(near, lit(0)) + coalesce(far, lit(0))


class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order_cols``, ascending with nulls first.

    The constructor runs a sampling job over ``like``, which can be any cheaper DataFrame with the
    same key and sort columns, such as the log before it is joined to the gateway responses. The
    same job can also detect ``hot_join_keys`` in the ``join_key`` column, for salting that join.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        join_key: str | None = None,
    ):
        self.keys = list(keys)
        self.shuffle_keys = list(keys)
        self.order = list(order_cols)
        self._point_type = like.select(point(keys, order_cols)).schema[0].dataType
        join_points = [point([join_key])] if join_key else []
        self.row_count, hot_samples = sample_groups(
            like, point(keys, order_cols), *join_points
        )
        self._cuts, *join_samples = hot_samples
        self.hot_join_keys = non_null_key_hashes(*join_samples) if join_key else None

    @property
    def partition_columns(self) -> list[str]:
        """Columns that annotated rows are partitioned by. Grouping on them avoids a shuffle."""
        return [*self.keys, SLICE_COLUMN] if self._cuts else self.keys

    def subdivided(self, *extra_keys: str) -> "SlicedWindow":
        """Return a copy also partitioned by ``extra_keys``, which can be added after ``gathered``."""
        sub_window = copy(self)
        sub_window.keys = [*self.keys, *extra_keys]
        return sub_window

    def in_hot_group(self) -> Column:
        """Check whether a row belongs to a hot group that is split into slices."""
        return xxhash64(*self.shuffle_keys).isin(
            sorted({bound.group for bound in self._cuts})
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice column, if needed, so that ``df`` has all ``partition_columns``."""
        if self._cuts and SLICE_COLUMN not in df.columns:
            return df.withColumn(SLICE_COLUMN, self._slice_number())
        return df

    def gathered(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` if needed and repartition it for ``annotate``.

        Columns added afterwards are neither materialized nor shuffled.
        """
        keys = [*self.shuffle_keys, SLICE_COLUMN] if self._cuts else self.shuffle_keys
        return repartition_by_size(self._stored(df), keys, self.row_count)

    def _stored(self, df: DataFrame) -> DataFrame:
        if self._cuts and SLICE_COLUMN not in df.columns:
            return materialize(self.sliced(df), COMPACT_CODEC)
        return df

    def annotate(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure, shuffling ``df`` once. A second call reuses that shuffle.

        When groups are sliced, the partial aggregates read the input a second time. The first call
        therefore materializes it, so that upstream joins run only once.
        """
        df = self._stored(df)
        window = Window.partitionBy(*self.partition_columns).orderBy(*self.order)
        ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        annotated = df.withColumns(
            {
                f"_near_{name}": m.within_slice(
                    m.along(self.partition_columns, self.order)
                )
                for name, m in measures.items()
            }
        ).withColumns(
            {
                f"_near_{name}": first(f"_near_{name}").over(ties_window)
                for name, measure in measures.items()
                if measure.skips_ties
            }
        )
        if self._cuts:
            # Safe to broadcast: there is one row per slice, and a group with n boundaries has
            # n + 1 slices, so the total is under 2 * MAX_SAMPLED_ROWS.
            cross_slice_aggs = broadcast(self._other_slices(df, measures))
            annotated = null_safe_join(
                annotated, cross_slice_aggs, self.partition_columns, "left"
            )

        def combine_partials(name: str) -> Column:
            far = col(f"_far_{name}") if self._cuts else lit(None)
            return measures[name].combine(col(f"_near_{name}"), far).alias(name)

        return annotated.select(*df.columns, *map(combine_partials, measures))

    def attach(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left join a lookup table with one row per group, without reshuffling an annotated ``df``.

        The lookup row for a hot group is replicated to each of that group's slices.
        """
        if self._cuts:
            bounds = self._sorted_cuts()
            group_hash = xxhash64(*self.shuffle_keys)
            first_slice = size(
                F.filter(bounds, lambda bound: bound["_group"] < group_hash)
            )
            last_slice = size(
                F.filter(bounds, lambda bound: bound["_group"] <= group_hash)
            )
            slice_ids = when(self.in_hot_group(), sequence(first_slice, last_slice))
            key_casts = {
                key: col(key).cast(df.schema[key].dataType) for key in self.keys
            }
            lookup = lookup.withColumns(key_casts).withColumn(
                SLICE_COLUMN, explode(slice_ids.otherwise(lit([_UNSLICED])))
            )
        return self.sliced(df).join(lookup, self.partition_columns, "left")

    def _other_slices(self, df: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        """Compute the cross-slice aggregates for each slice of a hot group."""
        sort_key = struct(*self.order)
        partial_aggs = (
            df.filter(self.in_hot_group())
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *(m.slice_summary(sort_key).alias(name) for name, m in measures.items())
            )
        )
        cross_slice_cols = (
            m.across_slices(col(name), m.along(self.keys, [SLICE_COLUMN])).alias(
                f"_far_{name}"
            )
            for name, m in measures.items()
        )
        return partial_aggs.select(*self.keys, SLICE_COLUMN, *cross_slice_cols)

    def _sorted_cuts(self) -> Column:
        bounds_json = lit("[" + ",".join(bound.point for bound in self._cuts) + "]")
        return sort_array(
            from_json(bounds_json, ArrayType(self._point_type), JSON_TIMESTAMP_OPTIONS)
        )

    def _slice_number(self) -> Column:
        """Compute the slice id by binary search: the number of boundaries at or before the row."""
        bounds = self._sorted_cuts()
        row_key = point(self.shuffle_keys, self.order)
        strides = [1 << bit for bit in reversed(range(len(self._cuts).bit_length()))]

        def advance_search(acc: Column, stride: Column) -> Column:
            can_advance = get(bounds, acc + stride - 1) <= row_key
            return when(can_advance, acc + stride).otherwise(acc)

        slice_id = when(
            self.in_hot_group(), aggregate(lit(strides), lit(0), advance_search)
        )
        return coalesce(slice_id, lit(_UNSLICED))
