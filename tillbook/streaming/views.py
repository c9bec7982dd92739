"""Reports that are updated incrementally with each micro-batch.

These views join the stream to large static tables. Spark disables adaptive query execution (AQE), including skew join
handling, for queries that use its state store. Each micro-batch therefore runs as a regular batch job, with state
persisted in a `LiveTable` alongside the report. The batch's key ranges are pushed down to the static and state table
scans, so each batch reads only the files and row groups that may contain its keys.
"""

from collections.abc import Sequence
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.money import percent, safe_divide, total
from tillbook.functions.periods import fiscal_year, month_label, month_start
from tillbook.model import CUSTOMERS, LINES, ORDERS
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import join_dimension
from tillbook.operators.ranges import build_range_filter
from tillbook.operators.records import get_latest_versions, parse_row_versions
from tillbook.operators.sales import completed_orders, order_sales, with_customer
from tillbook.sources.outputs import Output
from tillbook.sources.scratch import cached
from tillbook.sources.tables import Tables
from tillbook.streaming.live_table import LiveTable, partition_by_id_range


class LiveView(Protocol):
    """A report stored in the table `NAME` and updated with batches from the source table or feed `FED_WITH`."""

    NAME: ClassVar[str]
    FED_WITH: ClassVar[str]

    def __init__(self, tables: Tables, output: Output): ...

    def update(self, batch: DataFrame, batch_id: int, /) -> None: ...

    def read(self) -> DataFrame: ...


def _table(
    output: Output,
    name: str,
    *columns: str,
    key: Sequence[str] = (),
    partition: str = "0",
) -> LiveTable:
    return LiveTable(
        output, name, StructType.fromDDL(", ".join(columns)), key, partition
    )


def _filter_to_key_range(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    return df.filter(build_range_filter(batch, key))


class MonthlyRevenueView:
    """Orders, unique customers and revenue by month, region and segment, updated from a stream of order lines.

    Counted orders are tracked in a state table to deduplicate orders and customers whose lines span multiple batches.
    """

    NAME = "monthly_revenue"
    FED_WITH = LINES.name
    COUNTS = ("total_orders", "unique_customers", "valued_lines")

    def __init__(self, tables: Tables, output: Output):
        self.tables = tables
        self.counted = _table(
            output,
            "counted_orders",
            "order_id long, customer_id long, month string",
            partition="int(replace(month, '-', ''))",
        )
        self.view = _table(
            output,
            self.NAME,
            "month string, region string, segment string, total_orders long, unique_customers long",
            "net_revenue decimal(38,6), avg_order_value double, valued_lines long",
        )

    def _not_yet_counted(self, keys: DataFrame, counted_orders: DataFrame) -> DataFrame:
        """Filter the distinct `keys` to those not seen in earlier batches. Small batches only scan the state table."""
        seen_keys = (
            join_dimension(counted_orders, keys, keys.columns)
            .select(keys.columns)
            .distinct()
        )
        return keys.join(seen_keys, keys.columns, "left_anti")

    def update(self, lines: DataFrame, batch_id: int) -> None:
        customer_month_key = ["customer_id", "month"]
        orders = completed_orders(
            _filter_to_key_range(self.tables.orders, lines, "order_id")
        )
        sales = order_sales(orders, lines).withColumn(
            "month", month_label("order_date")
        )
        with cached(
            sales.select(
                "order_id",
                *customer_month_key,
                F.col("net").alias("net_revenue"),
                "valued_lines",
            )
        ) as sales:
            months = [month for (month,) in sales.select("month").distinct().collect()]
            counted_orders = self.counted.read(
                before=batch_id, where=F.col("month").isin(months)
            )
            new_orders = self._not_yet_counted(
                sales.select("order_id", *customer_month_key), counted_orders
            )
            new_buyers = self._not_yet_counted(
                sales.select(customer_month_key).distinct(), counted_orders
            )
            self.counted.upsert(new_orders.hint("rebalance", "month"), batch_id)

            one = F.lit(1)
            deltas = union_by_name(
                [
                    sales,
                    new_orders.withColumn("total_orders", one),
                    new_buyers.withColumn("unique_customers", one),
                ]
            )
            customers = _filter_to_key_range(
                self.tables.customers, sales, "customer_id"
            )
            deltas = with_customer(deltas, customers, "region", "segment")
            view = (
                union_by_name([deltas, self.view.read(before=batch_id)])
                .groupBy("month", "region", "segment")
                .agg(
                    *[total(name).alias(name) for name in self.COUNTS],
                    F.sum("net_revenue").alias("net_revenue"),
                )
                .withColumn(
                    "avg_order_value", safe_divide("net_revenue", "valued_lines")
                )
            )
            self.view.replace(view, batch_id)

    def read(self) -> DataFrame:
        return self.view.read().drop("valued_lines")


class SalesKpiView:
    """Revenue, order count, average order value and latest order date per fiscal year.

    Updated from a stream of orders. Assumes each order arrives exactly once.
    """

    NAME = "sales_cards"
    FED_WITH = ORDERS.name

    def __init__(self, tables: Tables, output: Output):
        self.tables = tables
        self.cards = _table(
            output,
            self.NAME,
            "fy int, revenue decimal(38,6), order_count long, aov double, last_order date",
        )

    def update(self, orders: DataFrame, batch_id: int) -> None:
        completed = completed_orders(orders)
        lines = self.tables.lines.filter(
            build_range_filter(completed, "order_id", month_start("order_date"))
        )
        sales = order_sales(
            with_customer(
                completed,
                _filter_to_key_range(self.tables.customers, completed, "customer_id"),
            ),
            lines,
        )
        deltas = sales.groupBy(fiscal_year("order_date").alias("fy")).agg(
            F.sum("net").alias("revenue"),
            F.count("*").alias("order_count"),
            F.max("order_date").alias("last_order"),
        )
        kpis = union_by_name([deltas, self.cards.read(before=batch_id)]).groupBy("fy")
        kpis = kpis.agg(
            total("revenue").alias("revenue"),
            F.sum("order_count").alias("order_count"),
            F.max("last_order").alias("last_order"),
        )
        self.cards.replace(
            kpis.withColumn("aov", safe_divide("revenue", "order_count")), batch_id
        )

    def read(self) -> DataFrame:
        return self.cards.read()


class ChurnKpiView:
    """Total, active and churned customer counts per segment.

    Initialized from the static customers table and updated from customer change records. Each change decrements the
    counts for the customer's previous state and increments those for the new state.
    """

    NAME = "churn_cards"
    FED_WITH = CUSTOMERS.feed
    COUNTS = ("customer_count", "active_customers", "churned_customers")

    def __init__(self, tables: Tables, output: Output):
        self.customers = tables.customers.select("customer_id", "segment", "is_active")
        self.states = _table(
            output,
            "customer_states",
            "customer_id long, sent_at timestamp_ntz, record_id long, segment string, is_active boolean",
            key=["customer_id"],
            partition=partition_by_id_range("customer_id"),
        )
        count_fields = [f"{name} long" for name in self.COUNTS]
        self.cards = _table(
            output, self.NAME, "segment string", *count_fields, "churn_rate_pct double"
        )

    def _entries(self, states: DataFrame, sign: int) -> DataFrame:
        conditions = (F.lit(True), F.col("is_active"), ~F.col("is_active"))
        return states.select(
            "segment",
            *[
                F.when(cond, sign).alias(name)
                for name, cond in zip(self.COUNTS, conditions)
            ],
        )

    def _totals(self, *count_dfs: DataFrame) -> DataFrame:
        kpis = (
            union_by_name(count_dfs)
            .groupBy("segment")
            .agg(*[total(name).alias(name) for name in self.COUNTS])
        )
        churn_rate = percent("churned_customers", "customer_count")
        return kpis.filter(F.col("customer_count") > 0).withColumn(
            "churn_rate_pct", churn_rate
        )

    def _changes(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's new or more recent customer states, with the previous state, if any, in `replaces`."""
        incoming = get_latest_versions(
            parse_row_versions(records, CUSTOMERS).select(self.states.schema.names),
            "customer_id",
        )
        range_filter = build_range_filter(records, "customer_id")
        stored = union_by_name(
            [
                self.states.read(before=batch_id, where=range_filter),
                self.customers.filter(range_filter),
            ]
        )
        current = get_latest_versions(
            stored.join(incoming, "customer_id", "left_semi"), "customer_id"
        )
        version = F.struct("sent_at", "record_id")
        current = current.select(
            "customer_id",
            version.alias("held_age"),
            F.struct("segment", "is_active").alias("replaces"),
        )
        joined = incoming.join(current, "customer_id", "left")
        return joined.filter(
            F.col("replaces").isNull() | (version > F.col("held_age"))
        ).drop("held_age")

    def update(self, records: DataFrame, batch_id: int) -> None:
        with cached(self._changes(records, batch_id)) as changes:
            self.states.upsert(changes, batch_id)
            old_states = changes.dropna(subset="replaces").select("replaces.*")
            kpis = self._totals(
                self._entries(changes, 1),
                self._entries(old_states, -1),
                self.read(before=batch_id),
            )
            self.cards.replace(kpis, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        if self.cards.is_started(before):
            return self.cards.read(before)
        return self._totals(self._entries(self.customers, 1))
