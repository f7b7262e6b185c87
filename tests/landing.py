"""Source row factories with valid defaults that tests can override, and a landing zone to write the rows to.

All names, addresses and card numbers are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

CARD_NUMBER = "0000111122223333"
_SALE_COLUMNS = "transactionid customerid franchiseid datetime product quantity unitprice totalprice paymentmethod cardnumber"
_COLUMNS = {
    "raw_suppliers": "supplierid name ingredient continent city district size approved longitude latitude",
    "raw_franchises": "franchiseid name city district zipcode country size longitude latitude supplierid",
    "raw_customers": "customerid first_name last_name email_address phone_number address city state country continent"
    " postal_zip_code gender",
    "raw_transactions": f"{_SALE_COLUMNS} note",
    "raw_shipments": "shipmentid franchiseid supplierid datetime ingredient quantity totalprice",
    "transaction_changes": f"commit_id change_type {_SALE_COLUMNS} note",
}
SCHEMAS = {
    table_name: pa.schema(
        [
            (name, pa.int64() if name.endswith("id") else pa.string())
            for name in column_names.split()
        ]
        + [("_arrived_at", pa.timestamp("us", "UTC"))]
    )
    for table_name, column_names in _COLUMNS.items()
}
SCHEMAS["orders"] = pa.schema(
    {"o_orderkey": pa.int64(), "o_orderdate": pa.timestamp("us")}
)
SCHEMAS["lineitem"] = pa.schema(
    {
        "l_orderkey": pa.int64(),
        "l_partkey": pa.int64(),
        "l_linenumber": pa.int32(),
        "l_discount": pa.float64(),
        "l_shipdate": pa.timestamp("us"),
    }
)


class SourceRow(NamedTuple):
    table: str
    values: dict


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _make_row(
    table_name: str, defaults: dict, arrived: str, changes: dict
) -> SourceRow:
    assert set(changes) <= set(SCHEMAS[table_name].names), changes
    return SourceRow(
        table_name, {**defaults, "_arrived_at": parse_utc(arrived), **changes}
    )


def make_supplier(
    key: int | None, arrived: str = "2024-04-01", **changes: object
) -> SourceRow:
    defaults = {
        "supplierid": key,
        "name": "Mill",
        "ingredient": "oats",
        "approved": "Y",
    }
    return _make_row(
        "raw_suppliers",
        {**defaults, "longitude": "10", "latitude": "50"},
        arrived,
        changes,
    )


def shop(key: int | None, arrived: str = "2024-04-01", **changes: object) -> SourceRow:
    defaults = {
        "franchiseid": key,
        "name": f"Shop {key}",
        "city": "Ulm",
        "country": "Germany",
        "size": "M",
    }
    return _make_row(
        "raw_franchises",
        {**defaults, "longitude": "10", "latitude": "48", "supplierid": 1},
        arrived,
        changes,
    )


def customer(
    key: int | None, arrived: str = "2024-04-01", **changes: object
) -> SourceRow:
    defaults = {
        "customerid": key,
        "first_name": "Ana",
        "last_name": "Roe",
        "email_address": f"c{key}@example.com",
    }
    return _make_row(
        "raw_customers",
        {**defaults, "country": "Germany", "postal_zip_code": "01234"},
        arrived,
        changes,
    )


def sale(
    key: int | None,
    arrived: str = "2024-05-31",
    price: str | None = "2.50",
    **changes: object,
) -> SourceRow:
    defaults = {
        "transactionid": key,
        "customerid": 1,
        "franchiseid": 1,
        "datetime": "2024-04-02 09:30:00",
        "product": "Bun",
        "quantity": "1",
        "unitprice": price,
        "totalprice": price,
        "paymentmethod": "visa",
        "cardnumber": CARD_NUMBER,
    }
    return _make_row("raw_transactions", defaults, arrived, changes)


def shipment(
    key: int | None, arrived: str = "2024-04-02", **changes: object
) -> SourceRow:
    defaults = {
        "shipmentid": key,
        "franchiseid": 1,
        "supplierid": 1,
        "quantity": "4",
        "totalprice": "84.00",
    }
    return _make_row("raw_shipments", defaults, arrived, changes)


def make_change(
    commit_id: int, change_type: str, key: int | None, **changes: object
) -> SourceRow:
    return SourceRow(
        "transaction_changes",
        {
            "commit_id": commit_id,
            "change_type": change_type,
            **sale(key, **changes).values,
        },
    )


def order(key: int, day: str | None = "2024-04-01") -> SourceRow:
    return SourceRow(
        "orders",
        {"o_orderkey": key, "o_orderdate": day and datetime.fromisoformat(day)},
    )


def make_order_line(
    key: int | None, ship_date: str | None = "2024-04-02", **changes: object
) -> SourceRow:
    defaults = {"l_orderkey": key, "l_partkey": 1, "l_linenumber": 1, "l_discount": 0.0}
    return SourceRow(
        "lineitem",
        {
            **defaults,
            "l_shipdate": ship_date and datetime.fromisoformat(ship_date),
            **changes,
        },
    )


def make_parent_rows() -> list[SourceRow]:
    """Build the supplier, franchise and customer rows that a default sale references."""
    return [make_supplier(1), shop(1), customer(1)]


class Landing:
    """A landing directory where each batch appends one Parquet file to every table it has rows for."""

    def __init__(self, root_dir: Path) -> None:
        self._folder = root_dir
        self.path = str(root_dir)
        for table_name, schema in SCHEMAS.items():
            self.add(table_name, schema.empty_table())

    def add(self, table_name: str, rows: pa.Table) -> None:
        """Append ``rows`` to ``table_name`` as a new Parquet file."""
        table_dir = self._folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows, table_dir / f"delivery-{len(list(table_dir.iterdir())):04d}.parquet"
        )

    def deliver(self, *rows: SourceRow) -> str:
        """Append ``rows`` to their tables and return the landing zone path."""
        for table_name, schema in SCHEMAS.items():
            if table_rows := [row.values for row in rows if row.table == table_name]:
                self.add(table_name, pa.Table.from_pylist(table_rows, schema))
        return self.path
