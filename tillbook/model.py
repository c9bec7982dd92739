"""Column, constraint and default definitions for the four retail tables.

These definitions are the single source of truth for readers, audits, loads and streams.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Expected values of the three categorical columns. The tables do not enforce them.
REGIONS = ("north", "south", "east", "west")
SEGMENTS = ("premium", "standard", "basic")
COMPLETED, CANCELLED, RETURNED = STATUSES = ("completed", "cancelled", "returned")

# Default calendar year for reports. Fiscal reports use the fiscal year that ends in it.
REPORT_YEAR = 2024


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    data_type: DataType
    required: bool = True
    unique: bool = False
    max_length: int | None = None
    default: bool | str | Decimal | None = None
    codes: tuple[str, ...] = ()
    references: "Table | None" = None

    @property
    def is_id(self) -> bool:
        """Whether this is an id column. Feeds deliver ids as numbers and all other fields as strings."""
        return isinstance(self.data_type, LongType)


@dataclass(frozen=True)
class Table:
    """A table definition and the name of its raw input feed. The first field is the primary key."""

    name: str
    feed: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def attributes(self) -> tuple[Field, ...]:
        """All fields except the primary key."""
        return self.fields[1:]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def feed_schema(self) -> StructType:
        envelope = [
            StructField("record_id", LongType()),
            StructField("sent_at", TimestampNTZType()),
        ]
        payload = [
            StructField(field.name, LongType() if field.is_id else StringType())
            for field in self.fields
        ]
        return StructType(envelope + payload)


CUSTOMERS = Table(
    "customers",
    "incoming_customers",
    (
        Field("customer_id", LongType(), unique=True),
        Field("name", StringType(), max_length=100),
        Field("email", StringType(), max_length=150, unique=True),
        Field("region", StringType(), max_length=20, codes=REGIONS),
        Field("segment", StringType(), max_length=20, codes=SEGMENTS),
        Field("registration_dt", DateType()),
        Field("is_active", BooleanType(), required=False, default=True),
        Field("churn_dt", DateType(), required=False),
    ),
)

PRODUCTS = Table(
    "products",
    "incoming_products",
    (
        Field("product_id", LongType(), unique=True),
        Field("name", StringType(), max_length=150),
        Field("category", StringType(), max_length=50),
        Field("unit_price", DecimalType(10, 2)),
        Field("cost_price", DecimalType(10, 2)),
    ),
)

ORDERS = Table(
    "sales_orders",
    "incoming_orders",
    (
        Field("order_id", LongType(), unique=True),
        Field("customer_id", LongType(), references=CUSTOMERS),
        Field("order_date", DateType()),
        Field(
            "status",
            StringType(),
            required=False,
            max_length=20,
            default=COMPLETED,
            codes=STATUSES,
        ),
    ),
)

LINES = Table(
    "order_items",
    "incoming_items",
    (
        Field("item_id", LongType(), unique=True),
        Field("order_id", LongType(), references=ORDERS),
        Field("product_id", LongType(), references=PRODUCTS),
        Field("quantity", IntegerType()),
        Field("unit_price", DecimalType(10, 2)),
        Field("discount_pct", DecimalType(5, 2), required=False, default=Decimal(0)),
    ),
)

# In dependency order: parent tables precede the tables that reference them.
TABLES = (CUSTOMERS, PRODUCTS, ORDERS, LINES)

SCHEMAS = {table.name: table.schema for table in TABLES} | {
    table.feed: table.feed_schema for table in TABLES
}
