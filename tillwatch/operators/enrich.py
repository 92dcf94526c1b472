"""Filter eligible transactions, join them to gateway responses and classify them."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from tillwatch import rules
from tillwatch.functions.columns import cached_expression
from tillwatch.functions.text import contains_ignore_case
from tillwatch.operators.hot_groups import (
    find_hot_keys,
    non_null_key_hashes,
    point,
    sample_groups,
)
from tillwatch.operators.keyed import (
    repartition_by_size,
    look_up,
    look_up_in_buckets,
    get_shuffle_partitions,
)
from tillwatch.operators.narrowing import prefilter_by_keys
from tillwatch.sources.schemas import BUCKETED, LOG_DATE_COLUMN
from tillwatch.sources.scratch import COMPACT_CODEC, materialize

DateRange = tuple[dt.date, dt.date]
# Hashes of the log's hot tokens, or None if the log has not been sampled yet.
HotTokens = list[int] | None

CLASSIFIED_COLUMNS = (
    "txn_id",
    "order_id",
    "txn_time",
    "txn_type",
    "amount",
    "gateway_sub_type",
    "gateway_order_type",
    "succeeded",
    "fraud_flag",
    "pmt_method",
)

# Dictionary encoding for each field of a packed response. The first value is the default for a
# missing response, and the last is the fallback for unlisted values.
_RESPONSE_VALUES = {
    "verdict": (None, True, False),
    "fraud_flag": (False, True),
    "gateway_sub_type": (None, *rules.STAGES, "other"),
    "gateway_order_type": (None, rules.BUY, rules.SUB, "other"),
}
_COPIES_PER_BLOCK = 10_000
_FRAUD = "fraud"
# Metadata key on ``token`` holding the approximate row count. Set only when no token is hot.
_EVEN_ROWS = "even_rows"


def is_auth() -> Column:
    """Return whether the transaction is an authorization (reserves funds)."""
    return col("txn_type") == rules.TXN_TYPE_AUTH


def is_receipt() -> Column:
    """Return whether the transaction is a receipt (captures funds)."""
    return col("txn_type") == rules.TXN_TYPE_RECEIPT


def is_paypal() -> Column:
    """Return whether a classified transaction was processed by PayPal rather than the gateway."""
    return col("pmt_method") == rules.PAYPAL


def is_decline() -> Column:
    """Return whether the gateway response is a decline."""
    return col("gateway_succeeded") == rules.GATEWAY_DECLINED


def in_date_range(bounds: DateRange | None) -> Column:
    """Build an inclusive UTC date range predicate on ``txn_time`` that pushes down to Parquet."""
    if bounds is None:
        return col("txn_time").isNotNull()
    start_date, end_date = bounds
    return ~is_before_date(start_date) & is_before_date(end_date + dt.timedelta(days=1))


def is_before_date(cutoff: dt.date) -> Column:
    """Return whether ``txn_time`` precedes the UTC ``cutoff`` date, or null if the time is null."""
    return col("txn_time") < lit(cutoff).cast("timestamp_ntz")


def filter_by_date_range(
    log: DataFrame,
    start_date: dt.date | None,
    end_date: dt.date | None,
    undated: bool = False,
) -> DataFrame:
    """Filter to an inclusive UTC date range, also keeping null timestamps if ``undated`` is set.

    Either bound may be None. The filters support Parquet predicate pushdown, as well as partition
    pruning when the log is partitioned by date.
    """
    for name in (
        ("txn_time", LOG_DATE_COLUMN)
        if LOG_DATE_COLUMN in log.columns
        else ("txn_time",)
    ):
        column = col(name)
        data_type = log.schema[name].dataType
        in_range = column.isNotNull()
        if start_date:
            in_range &= column >= lit(start_date).cast(data_type)
        if end_date:
            in_range &= column < lit(end_date + dt.timedelta(days=1)).cast(data_type)
        log = log.filter(in_range | column.isNull() if undated else in_range)
    return log


def try_candidates(log: DataFrame) -> DataFrame:
    """Return auths and receipts with a positive amount, the only rows any funnel uses."""
    return log.filter(
        col("txn_type").isin(rules.TXN_TYPE_RECEIPT, rules.TXN_TYPE_AUTH)
        & (col("amount") > 0)
    )


def purchase_candidates(log: DataFrame, bounds: DateRange | None = None) -> DataFrame:
    """Return receipts with a timestamp and a positive amount, optionally within ``bounds``."""
    return filter_by_date_range(
        try_candidates(log).filter(is_receipt()), *(bounds or (None, None))
    )


def filter_before_date(log: DataFrame, as_of: dt.date) -> DataFrame:
    """Return log rows dated strictly before ``as_of``."""
    return filter_by_date_range(log, None, as_of - dt.timedelta(days=1))


def gateway_verdict() -> Column:
    """Parse the gateway status as a boolean; null unless it is an exact approval or decline."""
    is_approved = col("gateway_succeeded") == rules.GATEWAY_APPROVED
    return when(is_approved, True).when(is_decline(), False)


def mentions_fraud() -> Column:
    """Return whether the response message mentions fraud. This also matches some approvals."""
    return contains_ignore_case(col("message"), _FRAUD)


def method_number() -> Column:
    """Map ``ec_type`` to an index into ``rules.METHODS``, defaulting to card for non-wallets."""
    checkout_type = col("ec_type")
    index_of = rules.METHODS.index
    return (
        when(contains_ignore_case(checkout_type, "paypal"), index_of(rules.PAYPAL))
        .when(
            contains_ignore_case(checkout_type, "applepay"), index_of(rules.APPLE_PAY)
        )
        .otherwise(index_of(rules.CREDIT_CARD))
    )


def method_name(method_index: Column) -> Column:
    """Decode a ``method_number`` to its ``pmt_method`` name."""
    return lit(list(rules.METHODS))[method_index]


def provider() -> Column:
    """Derive the payment provider, PayPal or the gateway, from ``pmt_method``."""
    return when(is_paypal(), rules.PAYPAL).otherwise(rules.GATEWAY)


def gateway_method() -> Column:
    """Map ``ec_type`` to Apple Pay or credit card. The gateway has no PayPal category.

    This matches ``method_number`` for gateway transactions, so both reports can share one column.
    A value containing both wallet names maps to PayPal there and to ``ApplePay`` here.
    """
    is_apple_pay = contains_ignore_case(col("ec_type"), "applepay")
    return when(is_apple_pay, rules.GATEWAY_APPLE_PAY).otherwise(rules.CREDIT_CARD)


def prefilter_responses(batch: DataFrame, gateway: DataFrame) -> DataFrame:
    """Drop most gateway responses that have no matching token in a ``batch`` of the log."""
    return prefilter_by_keys(gateway, batch.select("token").dropna())


def prepare_gateway(gateway: DataFrame) -> DataFrame:
    """Run a sampling pass to check for skew in a report that ``classify`` will read in full.

    If no token is hot, deduplication and the join can share one shuffle, with a partition count
    based on the report's size.
    """
    if gateway.schema["token"].metadata.get(BUCKETED):
        return gateway
    row_count, (hot_samples,) = sample_groups(gateway, point(["token"]))
    return (
        gateway
        if non_null_key_hashes(hot_samples)
        else gateway.withMetadata("token", {_EVEN_ROWS: row_count})
    )


def join_gateway(
    log: DataFrame, responses: DataFrame, hot: HotTokens = None
) -> DataFrame:
    """Left join the log to pre-aggregated gateway responses on token and add ``pmt_method``.

    The method is encoded as ``method_no`` for the shuffle and decoded afterwards. Responses that
    are bucketed by token are not shuffled.
    """
    encoded = log.withColumn("method_no", method_number())
    hot = find_hot_keys(log, "token") if hot is None else hot
    join_fn = (
        look_up_in_buckets
        if responses.schema["token"].metadata.get(BUCKETED)
        else look_up
    )
    joined = join_fn(encoded, responses, "token", spread_by="txn_id", hot=hot)
    return joined.withColumn("pmt_method", method_name(col("method_no")))


def resolve_success(df: DataFrame) -> DataFrame:
    """Add ``succeeded`` from the gateway verdict, falling back to the shop's. Null is unknown."""
    return df.withColumn("succeeded", coalesce("verdict", "is_successful"))


def _normalize_responses(gateway: DataFrame) -> DataFrame:
    normalized = gateway.withColumns(
        {"verdict": gateway_verdict(), "fraud_flag": mentions_fraud()}
    )
    return normalized.filter(col("token").isNotNull()).select(
        "token", *_RESPONSE_VALUES
    )


def _pack_distinct_responses(
    gateway: DataFrame, unskewed_row_count: int | None = None
) -> DataFrame:
    """Return each token's distinct responses, each packed into a small integer.

    Duplicates and unknown labels collapse before the shuffle, leaving at most 216 rows per token.
    This prevents a join explosion for tokens that are frequent in both tables. If
    ``unskewed_row_count`` is set, deduplication follows the shuffle and output is bucketed by token.
    """
    responses = _normalize_responses(gateway).select(
        "token", _pack_response().alias("response")
    )
    if not unskewed_row_count:
        return responses.distinct()
    repartitioned = repartition_by_size(responses, ["token"], unskewed_row_count)
    return repartitioned.distinct().withMetadata("token", {BUCKETED: True})


@cached_expression
def _pack_response() -> Column:
    """Encode each field as one hex digit holding the index of its value in ``_RESPONSE_VALUES``."""
    response = lit(0)
    for digit, (name, values) in enumerate(_RESPONSE_VALUES.items()):
        cases = (
            when(col(name).eqNullSafe(value), index)
            for index, value in enumerate(values)
        )
        response += coalesce(*cases, lit(len(values) - 1)) * 16**digit
    return response


@cached_expression
def _unpack_response() -> dict[str, Column]:
    response = coalesce("response", lit(0))
    return {
        name: lit(list(values))[shiftright(response, 4 * digit).bitwiseAND(0xF)]
        for digit, (name, values) in enumerate(_RESPONSE_VALUES.items())
    }


def distinct_responses(gateway: DataFrame) -> DataFrame:
    """Deduplicate the gateway report to at most 216 rows per token without affecting any rate.

    Unknown labels become ``other``, and messages are reduced to a fraud indicator.
    """
    responses = _pack_distinct_responses(gateway).withColumns(_unpack_response())
    verdict = col("verdict")
    status = when(verdict, rules.GATEWAY_APPROVED).when(
        ~verdict, rules.GATEWAY_DECLINED
    )
    return responses.select(
        "token",
        status.alias("gateway_succeeded"),
        when(col("fraud_flag"), _FRAUD).alias("message"),
        "gateway_sub_type",
        "gateway_order_type",
    )


def classify_without_gateway(log: DataFrame) -> DataFrame:
    """Classify transactions as if they had no gateway response, skipping the join."""
    with_defaults = log.withColumn("response", lit(None).cast("int")).withColumns(
        _unpack_response()
    )
    return resolve_success(
        with_defaults.withColumn("pmt_method", method_name(method_number()))
    )


def classify(log: DataFrame, gateway: DataFrame, hot: HotTokens = None) -> DataFrame:
    """Return one row per transaction and distinct response, with the ``CLASSIFIED_COLUMNS``.

    Gateway labels that no rule uses are mapped to ``other``.
    """
    unskewed_row_count = (
        gateway.schema["token"].metadata.get(_EVEN_ROWS) if hot == [] else None
    )
    join_input = log.filter(isnotnull("token")) if unskewed_row_count else log
    joined = join_gateway(
        join_input, _pack_distinct_responses(gateway, unskewed_row_count), hot
    )
    classified = resolve_success(joined.withColumns(_unpack_response()))
    if not unskewed_row_count:
        return classified
    null_token_rows = log.filter(isnull("token")).withColumn(
        "method_no", method_number()
    )
    return classified.unionByName(classify_without_gateway(null_token_rows))


def materialize_classified(classified: DataFrame) -> DataFrame:
    """Materialize the ``classify`` columns that the funnels need, to avoid recomputing the join."""
    return materialize(
        classified.select(*CLASSIFIED_COLUMNS, "method_no"), COMPACT_CODEC
    )


def classify_verbatim(
    log: DataFrame, gateway: DataFrame, hot: HotTokens = None
) -> DataFrame:
    """Classify rows for listings, keeping raw labels and counting duplicates in ``copies``."""
    responses = _normalize_responses(gateway)
    response_counts = responses.groupBy(responses.columns).agg(
        count("*").alias("copies")
    )
    # Label cardinality per token is unbounded, so a hot token's responses must not be broadcast.
    joined = join_gateway(
        log, response_counts.withMetadata("token", {BUCKETED: False}), hot
    )
    return resolve_success(joined.fillna({"fraud_flag": False, "copies": 1}))


def restore_duplicates(df: DataFrame, gateway: DataFrame) -> DataFrame:
    """Explode each ``classify_verbatim`` row into one row per copy of its response.

    If ``gateway`` has a hot token, blocks of copies are repartitioned across tasks to avoid skew.
    """
    remaining_copies = sequence(col("copies"), lit(1), lit(-_COPIES_PER_BLOCK))
    blocks = df.withColumn("copies", explode(remaining_copies))
    if find_hot_keys(gateway, "token"):
        blocks = blocks.repartition(get_shuffle_partitions(df), "txn_id", "copies")
    block = array_repeat(lit(0), least("copies", lit(_COPIES_PER_BLOCK)).cast("int"))
    return blocks.withColumn("copies", explode(block)).drop("copies")


def classified_transactions(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """Return one classified row per transaction and response, including duplicate responses."""
    classified = classify_verbatim(log, gateway).select(*CLASSIFIED_COLUMNS, "copies")
    return restore_duplicates(classified, gateway)
