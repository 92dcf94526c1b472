"""Repair chat transcripts into an optional system turn and alternating user and assistant turns.

Window functions detect each turn's fault, and the parser receives only one character per turn. A
conversation too long for one task is split into slices. Each slice is parsed from every possible
entry state (stack top), the resulting compact summaries determine the states at the slice
boundaries, and each slice is then repaired between its entry and exit states.
"""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    greatest,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    upper,
    when,
)

from tillwatch.functions.columns import first_matching_label, is_true
from tillwatch.llm import role_grammar
from tillwatch.llm.role_grammar import (
    EDIT_COSTS,
    DELETE,
    INSERT,
    REROLE,
    ROLE_NAMES,
    SegmentPath,
)
from tillwatch.llm.rows import evaluated_once, named, store, text_or_empty
from tillwatch.operators.sliced_window import SLICE_COLUMN, SlicedWindow, lag_value

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

_SORT_COLUMNS = ("turn", "role", "opening", "digest", "serial")
_PREFIX_CHARS = 256
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_PASSAGES_TYPE = pa.list_(pa.struct({name: pa.int64() for name in SegmentPath._fields}))
_ROUTE_TYPE = pa.list_(pa.struct({"entry": pa.int32(), "exit": pa.int32()}))


def _with_sort_columns(turns: DataFrame) -> DataFrame:
    """Return the turns with ``_SORT_COLUMNS``. ``serial`` only breaks ties of identical rows."""
    extra_cols = [
        named(name)
        for name in turns.columns
        if name.lower() not in ("turn", "role", "text")
    ]
    return turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        substring(text_or_empty(), 1, _PREFIX_CHARS).alias("opening"),
        sha2(text_or_empty(), 256).alias("digest"),
        monotonically_increasing_id().alias("serial"),
        struct(*extra_cols).alias("rest"),
    )


def _diagnose_turns(df: DataFrame, window: SlicedWindow) -> DataFrame:
    """Add ``fault``, ``illegal``, ``gap`` and ``place`` (the turn's row number in its slice)."""
    dedup_keys = ["conversation", "role", "digest"]
    order_cols = ["turn", "serial"]
    if SLICE_COLUMN in window.partition_columns:
        df = SlicedWindow(df, dedup_keys, order_cols).annotate(
            df, seen=lag_value(lit(True))
        )
        df = df.drop(SLICE_COLUMN)
    else:
        # Shuffle once; all later windows and joins reuse this partitioning.
        is_duplicate = lag(lit(True)).over(
            Window.partitionBy(*dedup_keys).orderBy(*order_cols)
        )
        df = df.repartition("conversation").withColumn("seen", is_duplicate)

    initial = substring("role", 1, 1)
    turn = col("turn")
    df = window.annotate(
        df, initial_before=lag_value(initial), turn_before=lag_value(turn)
    )
    last_char = substring(rtrim("text", lit(_WHITE_SPACE)), -1, 1)
    fault_conditions = {
        BLANK: last_char == "",
        DUPLICATE: col("seen"),
        TRUNCATED: ~last_char.isin(*".!?"),
    }
    slice_window = Window.partitionBy(*window.partition_columns).orderBy(*_SORT_COLUMNS)
    return df.withColumns(
        {
            "fault": first_matching_label(fault_conditions),
            "illegal": is_true(
                ~concat("initial_before", initial).isin(*_VALID_ROLE_TRANSITIONS)
            ),
            "gap": greatest(turn.cast("long") - col("turn_before") - 1, lit(0)),
            "place": row_number().over(slice_window),
        }
    )


def _turn_symbol() -> Column:
    """Encode a diagnosed turn as a single-character parser symbol."""
    initial = substring("role", 1, 1)
    fault = col("fault")
    role = when(initial.isin("s", *ROLE_NAMES), initial).otherwise(
        role_grammar.OTHER_ROLE
    )
    usable_symbol = when(fault.isNull(), role).when(fault == TRUNCATED, upper(role))
    return usable_symbol.otherwise(role_grammar.UNUSABLE)


def _concat_in_order(order_col: str, value_col: str) -> Column:
    """Return an aggregate that concatenates a group's ``value_col``, sorted by ``order_col``."""
    return array_join(
        sort_array(collect_list(struct(order_col, value_col)))[value_col], ""
    )


def _resolve_slice_states(segments: DataFrame) -> DataFrame:
    """Return the ``entry`` and ``exit`` parser states for each slice of the split conversations.

    The sample used for splitting bounds the number of slices, and therefore the size of each
    group and of the result.
    """

    @arrow_udf("array<struct<entry: long, exit: long, cost: long, rank: long>>")
    def parse_slices(symbols: pa.Array, is_last: pa.Array) -> pa.Array:
        slice_paths = map(
            role_grammar.passages, symbols.to_pylist(), is_last.to_pylist()
        )
        return pa.array(
            [[path._asdict() for path in paths] for paths in slice_paths],
            _PASSAGES_TYPE,
        )

    @evaluated_once
    @arrow_udf("array<struct<entry: int, exit: int>>")
    def select_states(conversations: pa.Array) -> pa.Array:
        def resolve_path(slices: list[list[dict]]) -> list[tuple[int, int]]:
            return role_grammar.find_best_path(
                [[SegmentPath(**path) for path in paths] for paths in slices]
            )

        return pa.array(map(resolve_path, conversations.to_pylist()), _ROUTE_TYPE)

    last_slices = broadcast(
        segments.groupBy("conversation").agg(F.max(SLICE_COLUMN).alias("last"))
    )
    paths = parse_slices("symbols", col(SLICE_COLUMN) == col("last")).alias("ways")
    parsed = segments.join(last_slices, "conversation").select(
        "conversation", SLICE_COLUMN, paths
    )
    sorted_slices = sort_array(collect_list(struct(SLICE_COLUMN, "ways"))).alias(
        "slices"
    )
    resolved = (
        parsed.groupBy("conversation")
        .agg(sorted_slices)
        .withColumn("tops", select_states("slices.ways"))
    )
    slice_states = resolved.select("conversation", inline(arrays_zip("slices", "tops")))
    return slice_states.select("conversation", f"slices.{SLICE_COLUMN}", "tops.*")


def _compute_repair_steps(diagnosed: DataFrame, window: SlicedWindow) -> DataFrame:
    """Compute the repair ``steps`` for each conversation or conversation slice."""

    @arrow_udf("array<string>")
    def plan_repairs(
        symbols: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        # Memoize the repairs, since most conversations share a few symbol sequences.
        columns = (
            column.to_pylist() for column in (symbols, entry_states, exit_states)
        )
        return pa.array(
            map(cache(role_grammar.repair_steps), *columns), pa.list_(pa.string())
        )

    partition_cols = window.partition_columns
    grouped_symbols = diagnosed.withColumn("symbol", _turn_symbol()).groupBy(
        *partition_cols
    )
    segments = grouped_symbols.agg(_concat_in_order("place", "symbol").alias("symbols"))
    boundary_states = [lit(role_grammar.START), lit(role_grammar.ACCEPTED)]
    if SLICE_COLUMN in partition_cols:
        # Slices are small but expensive to parse, so repartition by count rather than data size.
        parallelism = diagnosed.sparkSession.sparkContext.defaultParallelism
        segments = store(segments).repartition(4 * parallelism, *partition_cols)
        slice_states = store(
            _resolve_slice_states(segments.filter(window.in_hot_group()))
        )
        segments = segments.join(broadcast(slice_states), partition_cols, "left")
        boundary_states = map(coalesce, ("entry", "exit"), boundary_states)
    return segments.select(
        *partition_cols, plan_repairs("symbols", *boundary_states).alias("steps")
    )


def _lookup(mapping: dict, key_col: Column) -> Column:
    return coalesce(*(when(key_col == key, value) for key, value in mapping.items()))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Return the minimum-cost edits that make each conversation well formed, one row per edit.

    ``turns`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Roles are matched by their
    first letter. A turn's ``fault`` is the first that applies of ``blank``, ``duplicate`` (same
    role and text as an earlier turn) and ``truncated`` (does not end in ``.``, ``!`` or ``?``).
    Blank and duplicate turns must be deleted. Keeping a turn costs 0, changing its role 2,
    inserting an empty turn 2 and deleting a turn 3; retaining a truncated turn adds 1. Ties go to
    the repair whose action codes sort first.

    Adds these columns, replacing any with the same name: ``position`` (sort key for a
    conversation's edits), ``action`` (``K``, ``R``, ``I`` or ``D``), ``fault``, ``cost``,
    ``illegal`` (the original role could not follow the previous one) and ``gap`` (count of turn
    numbers skipped just before). ``role`` holds the repaired role, so filtering out action ``D``
    gives the repaired conversations. Inserted rows have a null turn number and nulls in all
    additional columns of ``turns``.

    A null role or text is treated as empty, and very long texts are compared in full by SHA-256.
    Rows with a null id form one conversation. Null turn numbers sort first; rows with the same
    turn number are ordered by role, first 256 characters and digest. Repeated rows are flagged as
    duplicates. Empty input produces empty output.
    """
    df = _with_sort_columns(turns)
    window = SlicedWindow(df, ["conversation"], _SORT_COLUMNS)
    diagnosed = _diagnose_turns(df, window)
    partition_cols = window.partition_columns
    planned = diagnosed.join(
        _compute_repair_steps(diagnosed, window).hint("merge"), partition_cols
    )
    step = regexp_extract_all(element_at("steps", col("place")), lit(".."), 0)
    planned = planned.withColumn("step", step).drop("steps")
    edits = planned.select("*", posexplode("step").alias("nth", "edit"))

    action = substring("edit", 1, 1)
    new_role = _lookup(ROLE_NAMES, substring("edit", 2, 1))

    def original_or_default(value: Column, if_inserted: object = None) -> Column:
        return when(action != INSERT, value).otherwise(if_inserted)

    fault = original_or_default(col("fault"))
    slice_id = col(SLICE_COLUMN) if SLICE_COLUMN in partition_cols else lit(0)
    truncation_cost = when(
        (fault == TRUNCATED) & (action != DELETE), role_grammar.TRUNCATION_COST
    )
    output_cols = {
        "conv_id": col("conversation.conv_id"),
        "turn": original_or_default(col("turn")),
        "role": when(action.isin(INSERT, REROLE), new_role).otherwise(col("role")),
        "text": original_or_default(col("text"), ""),
        "position": struct(slice_id.alias("part"), "place", "nth"),
        "action": action,
        "fault": fault,
        "cost": _lookup(EDIT_COSTS, action) + truncation_cost.otherwise(0),
        "illegal": original_or_default(col("illegal"), False),
        "gap": original_or_default(col("gap"), 0),
    }
    extra_cols = (name for name in turns.columns if name.lower() not in output_cols)
    output_cols |= {name: original_or_default(col("rest")[name]) for name in extra_cols}
    return edits.select(*(value.alias(name) for name, value in output_cols.items()))


def repair_report(edits: DataFrame) -> DataFrame:
    """Summarize the faults and repair costs from ``repair_conversations`` per ``conv_id``.

    The columns are ``gaps``, a count for each of the ``FAULTS``, ``illegal``, ``cost`` and
    ``audit`` (the action codes in order). Long conversations are pre-aggregated per slice.
    """
    metrics = {
        "gaps": F.sum("gap"),
        **{fault: count_if(col("fault") == fault) for fault in FAULTS},
        "illegal": count_if("illegal"),
        "cost": F.sum("cost"),
    }
    slice_totals = edits.groupBy("conv_id", col("position.part").alias("part")).agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        _concat_in_order("position", "action").alias("audit"),
    )
    totals = (F.sum(name).alias(name) for name in metrics)
    return slice_totals.groupBy("conv_id").agg(
        *totals, _concat_in_order("part", "audit").alias("audit")
    )
