"""Typed access to the stored tables and their feeds."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.periods import Period, month_label, month_start
from tillbook.model import CUSTOMERS, LINES, ORDERS, PRODUCTS, SCHEMAS, TABLES, Table
from tillbook.operators.ranges import build_range_filter
from tillbook.sources.files import child
from tillbook.sources.layout import ORDER_MONTH, PARTITION_COLUMNS, Layout


class Tables:
    """A retailer's tables, keyed by name. Tables are loaded lazily, so a job only requires those it reads."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    @classmethod
    def of(cls, **dfs: DataFrame) -> "Tables":
        """Wrap DataFrames, keyed by table name, that already have the declared columns."""
        return cls(dfs.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name).drop(*PARTITION_COLUMNS.values())

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS.name]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS.name]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS.name]

    @property
    def lines(self) -> DataFrame:
        return self[LINES.name]

    def _is_by_month(self, name: str) -> bool:
        return ORDER_MONTH in self._open(name).columns

    def _in_months(self, name: str, period: Period) -> DataFrame:
        start = f"{period.first:%Y-%m}" if period.first else ""
        return (
            self._open(name)
            .filter(F.col(ORDER_MONTH).between(start, f"{period.last:%Y-%m}"))
            .drop(ORDER_MONTH)
        )

    def orders_in(self, period: Period | None) -> DataFrame:
        """Return the orders in `period`, or all orders if it is None. Prunes month partitions where available."""
        if period is None:
            return self.orders
        orders = (
            self._in_months(ORDERS.name, period)
            if self._is_by_month(ORDERS.name)
            else self.orders
        )
        return orders.filter(period.holds("order_date"))

    def lines_in(self, period: Period | None) -> DataFrame:
        """Return a superset of the lines for `orders_in(period)`, pruned as far as possible without a join.

        Unless lines are partitioned by month, this filters on the period's order ID range, as IDs increase over time.
        """
        if period is None:
            return self.lines
        if self._is_by_month(LINES.name):
            return self._in_months(LINES.name, period)
        return self.lines.filter(build_range_filter(self.orders_in(period), "order_id"))

    def lines_of(self, orders: DataFrame) -> DataFrame:
        """Like `lines_in`, but for a subset of the stored orders, which must still have their stored dates."""
        if not self._is_by_month(LINES.name):
            return self.lines.filter(
                build_range_filter(orders, "order_id", month_start("order_date"))
            )
        months = [
            month
            for (month,) in orders.select(month_label("order_date"))
            .distinct()
            .collect()
        ]
        return (
            self._open(LINES.name)
            .filter(F.col(ORDER_MONTH).isin(months))
            .drop(ORDER_MONTH)
        )

    def stored(self) -> dict[str, DataFrame]:
        """Return the four stored tables keyed by name, with only their declared columns."""
        return {table.name: self[table.name].select(table.columns) for table in TABLES}

    def feeds(self) -> dict[str, DataFrame]:
        """Return the four feeds keyed by name."""
        return {table.feed: self[table.feed] for table in TABLES}


def table_path(location: str, name: str, file_format: str = "parquet") -> str:
    """Return the table path `<location>/<name>.<format>`, which may be a single file or a directory."""
    return child(location, f"{name}.{file_format}")


def load_tables(spark: SparkSession, location: str) -> Tables:
    """Load the Parquet tables in `location` using their declared schemas and the layout manifest, if present."""
    layout = Layout.find(spark, location)

    def load_table(name: str) -> DataFrame:
        if layout and name in PARTITION_COLUMNS:
            return layout.open_table(spark, name, table_path(location, name))
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))

    return Tables(load_table)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast `df` to a table's declared types. Missing optional columns get their defaults; nulls are preserved."""
    missing_columns = {
        field.name: F.lit(field.default)
        for field in table.fields
        if not field.required and field.name not in df.columns
    }
    return df.withColumns(missing_columns).select(
        [F.col(field.name).cast(field.data_type) for field in table.fields]
    )


def adopt_tables(**dfs: DataFrame) -> Tables:
    """Conform external DataFrames (e.g. from a catalog or JDBC), keyed by table name, to the declared schemas."""
    tables_by_name = {table.name: table for table in TABLES}
    return Tables.of(
        **{
            name: conform_to_schema(df, tables_by_name[name])
            for name, df in dfs.items()
        }
    )
