"""Build small input tables as Parquet directories."""

import datetime as dt
import os
import time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.sources import schemas

_DERIVED_TABLES = (
    schemas.REPORTED_LOG,
    schemas.REPORTED_RESPONSES,
    schemas.ORDER_SPANS,
)
_DECLARED_TABLES = [
    value for value in vars(schemas).values() if isinstance(value, schemas.Table)
]
TABLES = {
    table.name: table for table in _DECLARED_TABLES if table not in _DERIVED_TABLES
}
AS_OF = dt.date(2024, 4, 13)
YESTERDAY = dt.date(2024, 4, 12)

_FIRST_FILE_TIME = time.time() - 3600


def parse_timestamp(clock: str | None) -> dt.datetime | None:
    """Parse ``HH:MM`` as a time on ``YESTERDAY``, or ``MM-DD HH:MM`` as a timestamp in 2024."""
    if clock is None:
        return None
    return dt.datetime.fromisoformat(
        f"2024-{clock}" if " " in clock else f"{YESTERDAY} {clock}"
    )


def txn(
    txn_id, order_id, clock, txn_type, amount, ec_type="Visa", is_successful=True
) -> dict:
    """Build a transaction log row that uses ``txn_id`` as its token."""
    return {
        "txn_id": txn_id,
        "order_id": order_id,
        "txn_time": parse_timestamp(clock),
        "txn_type": txn_type,
        "amount": Decimal(str(amount)),
        "is_successful": is_successful,
        "ec_type": ec_type,
        "token": txn_id,
        "loaded_at": parse_timestamp(clock or "23:00"),
    }


def response(
    token, succeeded, message=None, sub_type=None, order_type=None, clock="12:00"
) -> dict:
    """Build a gateway response row."""
    return {
        "token": token,
        "gateway_succeeded": succeeded,
        "message": message,
        "gateway_sub_type": sub_type,
        "gateway_order_type": order_type,
        "loaded_at": parse_timestamp(clock),
    }


def add_file(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table, with increasing mtimes so streams read files in order."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table].schema)), path
    )
    os.utime(path, (_FIRST_FILE_TIME + file_index,) * 2)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir``; omitted tables are written empty."""
    for name in TABLES:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)
