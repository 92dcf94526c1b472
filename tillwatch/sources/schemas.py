"""Schema definitions for the input tables and the daily report."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillwatch import rules

# Optional partition column of the transaction log. It must be the UTC date of ``txn_time``.
LOG_DATE_COLUMN = "txn_date"
# Column metadata key indicating that the table is bucketed by that column.
BUCKETED = "bucketed"


class Table(NamedTuple):
    """An input table definition. ``optional`` columns are read when present.

    ``lookup_key`` is the join key. Joins take advantage of any bucketing on that column.
    """

    name: str
    schema: StructType
    optional: tuple[StructField, ...] = ()
    lookup_key: str | None = None

    def without(self, *columns: str) -> "Table":
        """Return a copy with ``columns`` dropped from the schema."""
        return self._replace(
            schema=StructType([f for f in self.schema if f.name not in columns])
        )


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_TRANSACTION_TYPES = {
    "order_id": LongType(),
    "txn_time": TimestampNTZType(),
    "txn_type": IntegerType(),
    "amount": DecimalType(18, 2),
    "is_successful": BooleanType(),
    "ec_type": StringType(),
    "token": StringType(),
}
TRANSACTION_FIELDS = tuple(_TRANSACTION_TYPES)

TRANSACTIONS = Table(
    "payment_transactions",
    _struct(txn_id=StringType(), **_TRANSACTION_TYPES, loaded_at=TimestampNTZType()),
)
GATEWAY_REPORT = Table(
    "gateway_report",
    _struct(
        token=StringType(),
        gateway_succeeded=StringType(),
        message=StringType(),
        gateway_sub_type=StringType(),
        gateway_order_type=StringType(),
        loaded_at=TimestampNTZType(),
    ),
)
REPORTED_LOG = TRANSACTIONS.without("loaded_at")._replace(
    optional=(StructField(LOG_DATE_COLUMN, DateType()),)
)
REPORTED_RESPONSES = GATEWAY_REPORT.without("loaded_at")._replace(lookup_key="token")
SHOP_ORDERS = Table(
    "shop_orders", _struct(order_id=LongType(), site_part=IntegerType())
)
RECURRING_ORDERS = Table(
    "recurring_orders", _struct(order_id=LongType(), attempts=IntegerType())
)
ORDER_SPANS = Table(
    "order_spans",
    _struct(order_id=LongType(), began=TimestampNTZType(), last_date=DateType()),
)
TRANSACTION_CHANGES = Table(
    "transaction_changes",
    _struct(
        change_id=LongType(),
        txn_id=StringType(),
        op=StringType(),
        changed_at=TimestampNTZType(),
        **_TRANSACTION_TYPES,
    ),
)
GATEWAY_EXPORT = Table(
    "gateway_export",
    _struct(line_id=LongType(), loaded_at=TimestampNTZType(), raw_line=StringType()),
)
DECLINE_REVIEWS = Table(
    "decline_reviews",
    _struct(review_id=LongType(), token=StringType(), cause=StringType()),
)
SAVED_REPORTS = Table(
    "saved_reports",
    _struct(
        run_id=LongType(),
        storefront_id=LongType(),
        report_date=DateType(),
        saved_at=TimestampNTZType(),
        payload=StringType(),
    ),
)

REPORT_MEASURES = {
    f"{funnel.code}_{measure}": LongType() if measure == "Total" else DoubleType()
    for funnel in rules.FUNNELS
    for measure in ("Total", *rules.METRICS)
}
DAILY_REPORT = _struct(Period=StringType(), **REPORT_MEASURES)
REPORT_HISTORY = _struct(report_date=DateType(), Period=StringType(), **REPORT_MEASURES)
