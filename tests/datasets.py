"""Small source datasets for tests. All names, emails and corrupted values are synthetic."""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.model import SCHEMAS

RowsByTable = dict[str, list[tuple]]


def _coerce_value(value, data_type: pa.DataType):
    """Coerce a value to the column type so tests can give dates, timestamps and decimals as strings or numbers."""
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value


def write_file(path: Path, table: str, rows: Iterable[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[table])
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all eight tables to `folder` and return its path. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def read_tables(source_dir: str) -> RowsByTable:
    return {
        name: [
            tuple(row.values())
            for row in pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        ]
        for name in SCHEMAS
    }


def customer(
    key: int,
    region="north",
    segment="basic",
    registered="2022-01-01",
    active=True,
    churned=None,
) -> tuple:
    return (
        key,
        f"Customer {key}",
        f"c{key}@shop.example",
        region,
        segment,
        registered,
        active,
        churned,
    )


def product(key: int, category="Garden", price=100, cost=60) -> tuple:
    return key, f"Product {key}", category, price, cost


def make_single_line_orders(sales: Iterable[tuple]) -> RowsByTable:
    """Build completed orders of one undiscounted unit each from (customer ID, date, product ID, price) tuples."""
    indexed_sales = list(enumerate(sales, 1))
    return {
        "sales_orders": [
            (key, customer_id, order_date, "completed")
            for key, (customer_id, order_date, _, _) in indexed_sales
        ],
        "order_items": [
            (key, key, product_id, 1, price, 0)
            for key, (_, _, product_id, price) in indexed_sales
        ],
    }


def make_small_dataset() -> RowsByTable:
    """Build a dataset small enough to verify every report by hand.

    Order 4 is a same-day repeat purchase after order 3, and order 9 has no line items. Line item 4 totals exactly
    9.045, item 7 has a zero price and item 9 has a null discount. Customers 5 and 6 have no orders.
    """
    return {
        "customers": [
            customer(1, "north", "premium", "2022-04-01"),
            customer(2, "north", "standard", "2022-06-15", False, "2024-02-10"),
            customer(3, "south", "premium", "2023-01-20"),
            customer(4, "south", "standard", "2022-09-09", False, "2023-02-05"),
            customer(5, "east", "basic", "2024-12-01"),
            customer(6, "west", "basic", "2025-01-02"),
        ],
        "products": [
            product(1, "Audio", 1000, 600),
            product(2, "Bedding", 500, 350),
            product(3, "Groceries", 10.05, 6),
        ],
        "sales_orders": [
            (1, 1, "2023-01-10", "completed"),
            (2, 1, "2023-04-01", "completed"),
            (3, 1, "2024-01-15", "completed"),
            (4, 1, "2024-01-15", "completed"),
            (5, 2, "2024-02-01", "completed"),
            (6, 3, "2024-03-31", "completed"),
            (7, 3, "2024-04-01", "cancelled"),
            (8, 4, "2023-01-05", "returned"),
            (9, 1, "2024-02-29", "completed"),
        ],
        "order_items": [
            (1, 1, 1, 1, 1000, 0),
            (2, 2, 2, 2, 500, 10),
            (3, 3, 1, 2, 950, 10),
            (4, 3, 3, 1, 10.05, 10),
            (5, 4, 2, 1, 500, 0),
            (6, 5, 2, 3, 500, 5),
            (7, 5, 3, 1, 0, 0),
            (8, 6, 1, 1, 1000, 15),
            (9, 6, 2, 1, 500, None),
            (10, 7, 1, 1, 1000, 0),
            (11, 8, 2, 1, 500, 0),
        ],
    }


EDGE_CASE_STRINGS = (
    "",
    " ",
    '""',
    'a "b", c',
    "back\\slash\\",
    "\\N",
    "null",
    "two\nlines",
    "dos\r\nline\r",
    "#hash\ttab",
    "﻿mark\x00",
    "Décor",
    "Décor",
    "￮",
    "झोला 🛒",
)
_REGIONS = ("north", "south", "east", "west") * 3 + (
    "all",
    "",
    "North",
    "north east",
    "west ",
    "élan",
    "a/b=%20",
)
_SEGMENTS = ("premium", "standard", "standard", "basic") * 2 + (
    "all",
    "",
    " basic",
    "🛒" * 20,
)
_STATUSES = ("completed",) * 14 + (
    "cancelled",
    "returned",
    "returned",
    None,
    "",
    "Completed",
    "completed ",
)
_BOUNDARY_DAYS = (
    "2022-03-31",
    "2022-12-31",
    "2023-03-31",
    "2023-04-01",
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
)
_BOUNDARY_DAYS += (
    "2024-03-31",
    "2024-04-01",
    "2024-06-30",
    "2024-07-01",
    "2024-12-31",
    "2025-01-01",
)
_EDGE_CASE_DATES = (
    "2025-02-30",
    "2025-2-7",
    " 2024-01-01",
    "2024-01-01\n",
    "0999-12-31",
    "1500-02-29",
    "20240101",
    "२०२४-01-01",
)
_EDGE_CASE_NUMBERS = (
    "1,299.00",
    "1e3",
    "12.345",
    "+5",
    "5.",
    ".5",
    "-",
    "7\n",
    " 7",
    "२",
    "2147483648",
    "000000000007",
    "-0",
)


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *alternatives, share: float = 0.08):
        return self.choice(alternatives) if self.random() < share else default

    def day(self) -> str:
        return self.mostly(
            str(date(2022, 1, 1) + timedelta(self.randrange(1125))),
            *_BOUNDARY_DAYS,
            share=0.35,
        )

    def price(self) -> str:
        return self.mostly(
            self.choice(("10.05", "12.15", "100", "100", "250.5")),
            "0",
            "-10.05",
            "0.01",
            "9999.99",
        )

    def sent(self, value, *edge_cases):
        """Simulate raw feed data by occasionally replacing `value` with null, an empty string or an edge case."""
        return self.mostly(value, None, "", *edge_cases, share=0.12)


def _make_feed_records(rng: _RandomDataGenerator, payloads: list[tuple]) -> list[tuple]:
    """Build shuffled records with duplicates, timestamped at 30-minute intervals across a DST spring-forward."""
    start = datetime(2025, 3, 8, 22)
    records = [
        (
            key,
            start
            + timedelta(
                minutes=30 * rng.randrange(14),
                microseconds=rng.mostly(0, 1, -1, share=0.2),
            ),
            *payload,
        )
        for key, payload in enumerate(payloads, -3)
    ]
    records += rng.choices(records, k=len(records) // 4)
    rng.shuffle(records)
    return records


def make_edge_case_tables(seed: int = 0) -> RowsByTable:
    """Generate random tables with many ties, boundary values, orphans and dirty values; only declared constraints hold."""
    rng = _RandomDataGenerator(seed)
    customer_ids = [*range(-2, 45), 2**63 - 1]
    product_ids = [*range(-1, 24), 100, -(2**63)]
    order_ids = rng.sample(range(-50, 2000), 500)

    def pick_customer_id() -> int:
        return rng.mostly(
            rng.choice(customer_ids[5:]), 7, 7, 7, 7, 7, 50, 9_000_000_000, share=0.4
        )

    def make_line_item() -> tuple:
        order_id = rng.mostly(rng.choice(order_ids), order_ids[0], 2001, 2002)
        product_id = rng.mostly(
            product_ids[(order_id + rng.randrange(4)) % 26],
            1,
            1,
            1,
            1,
            30,
            -(2**63),
            share=0.4,
        )
        discount = rng.mostly(
            rng.choice(("0", "10", "20", "50")),
            None,
            "-5",
            "100",
            "120",
            "10.01",
            share=0.2,
        )
        return (
            order_id,
            product_id,
            rng.mostly(rng.randint(1, 3), 0, -2, 49),
            rng.price(),
            discount,
        )

    def make_customer(key: int) -> tuple:
        email = rng.mostly(
            f"c{key}@shop.example",
            "",
            "shared@shop.example",
            "SHARED@shop.example",
            share=0.15,
        )
        churned = rng.choice((None, None, rng.day()))
        active = rng.choice((True, True, False, None))
        return (
            key,
            rng.choice(EDGE_CASE_STRINGS),
            email,
            rng.choice(_REGIONS),
            rng.choice(_SEGMENTS),
            rng.day(),
            active,
            churned,
        )

    customers = [make_customer(key) for key in customer_ids]
    products = [
        (key, *rng.choices(EDGE_CASE_STRINGS, k=2), rng.price(), rng.price())
        for key in product_ids
    ]
    orders = [
        (key, pick_customer_id(), rng.day(), rng.choice(_STATUSES)) for key in order_ids
    ]
    line_items = [
        (key, *make_line_item()) for key in rng.sample(range(-10, 5000), 1500)
    ]

    def make_incoming_row(
        existing_rows: list[tuple], new_values: tuple, new_keys: range
    ) -> tuple:
        """Return an existing row unchanged, or new values with an existing, new or null key."""
        row = rng.choice(existing_rows[:25])
        return rng.choice(
            (
                row,
                (row[0], *new_values),
                (row[0], *new_values),
                (rng.choice(new_keys), *new_values),
                (None, *new_values),
            )
        )

    def make_customer_record() -> tuple:
        key, *text_fields, registered, active, churned = make_incoming_row(
            customers, make_customer(rng.randrange(150))[1:], range(45, 60)
        )
        active_flag = {
            True: rng.choice(("true", "1")),
            False: rng.choice(("false", "0")),
            None: None,
        }[active]
        text_fields = [rng.mostly(text, None, "x" * 151) for text in text_fields]
        return (
            key,
            *text_fields,
            rng.sent(registered, *_EDGE_CASE_DATES),
            rng.sent(active_flag, "yes", "TRUE"),
            rng.sent(churned, "1000-01-01"),
        )

    def make_product_record() -> tuple:
        new_values = (
            "Item",
            rng.choice(("Garden", "Garden ")),
            rng.choice(("100", "100.00", "99.5")),
            "60",
        )
        key, name, category, price, cost = make_incoming_row(
            products[:6], new_values, range(28, 32)
        )
        return (
            key,
            rng.sent(name, "x" * 151),
            category,
            rng.sent(price, *_EDGE_CASE_NUMBERS),
            cost,
        )

    def make_order_record() -> tuple:
        key, customer_id, order_date, status = make_incoming_row(
            orders,
            (pick_customer_id(), rng.day(), rng.choice(_STATUSES)),
            range(2002, 2010),
        )
        return (
            key,
            rng.mostly(customer_id, None),
            rng.sent(order_date, *_EDGE_CASE_DATES, "1582-10-10", "9999-12-31"),
            rng.sent(status, "x" * 21),
        )

    def make_line_item_record() -> tuple:
        new_values = (
            rng.choice([*order_ids[:25], *range(2001, 2012)]),
            *make_line_item()[1:],
        )
        key, order_id, product_id, quantity, price, discount = make_incoming_row(
            line_items, new_values, range(5000, 5040)
        )
        numeric_fields = [
            rng.sent(value, *_EDGE_CASE_NUMBERS)
            for value in (str(quantity), price, discount)
        ]
        return (
            key,
            rng.mostly(order_id, None),
            rng.mostly(product_id, None),
            *numeric_fields,
        )

    record_factories = {
        "incoming_customers": make_customer_record,
        "incoming_products": make_product_record,
        "incoming_orders": make_order_record,
        "incoming_items": make_line_item_record,
    }
    base_tables = {
        "customers": customers,
        "products": products,
        "sales_orders": orders,
        "order_items": line_items,
    }
    return base_tables | {
        name: _make_feed_records(rng, [make_record() for _ in range(200)])
        for name, make_record in record_factories.items()
    }
