"""Additive aggregates by exact region, segment and fiscal period. These are the only scans of the large tables.

Each order belongs to one group, so distinct order counts are additive across groups, like revenue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import line_sum, total, zero_if_null
from tillbook.functions.periods import (
    Period,
    date_literal,
    fiscal_month,
    fiscal_quarter,
    fiscal_year,
)
from tillbook.operators.joins import join_dimension
from tillbook.operators.sales import (
    category_sales,
    completed_orders,
    completed_sales,
    customer_lines,
    truncate_to_month,
    filter_by_period,
    compute_rollups,
    with_customer,
    with_order,
    with_product,
)
from tillbook.sources.tables import Tables

MONTHLY_GRAIN = ("region", "segment", "order_date")


def aggregate_sales(tables: Tables, fy: int, with_prior: bool = False) -> DataFrame:
    """Aggregate `revenue` and `order_count` by region, segment and fiscal month. `is_current` flags rows in `fy`."""
    sales = completed_sales(tables, Period.fiscal_year(fy, with_prior))
    by_month = truncate_to_month(
        with_customer(sales, tables.customers, "region", "segment")
    ).groupBy(*MONTHLY_GRAIN)
    return _to_fiscal_periods(
        by_month.agg(total("net").alias("revenue"), F.count("*").alias("order_count")),
        fy,
    )


def aggregate_sales_and_categories(
    tables: Tables, fy: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize monthly sales (including the prior year) and category aggregates, joining lines to orders once."""
    period = Period.fiscal_year(fy, with_prior=True)
    completed = completed_orders(tables.orders_in(period))
    products = tables.products.select("product_id", "category")
    orders = with_customer(
        completed, tables.customers, "region", "segment", spread_by="order_id"
    )
    lines = join_dimension(
        tables.lines_in(period), products, "product_id", "left", spread_by="order_id"
    )
    sales = category_sales(with_order(lines, truncate_to_month(orders)), MONTHLY_GRAIN)
    rollups = compute_rollups(sales, [MONTHLY_GRAIN, [*MONTHLY_GRAIN, "category"]])
    monthly_sales, categories = (
        rollup.withColumn("revenue", zero_if_null("net")) for rollup in rollups
    )
    categories = filter_by_period(categories, Period.fiscal_year(fy)).dropna(
        subset="category"
    )
    return _to_fiscal_periods(monthly_sales, fy), categories.withColumn(
        "fiscal_quarter", fiscal_quarter("order_date")
    )


def _to_fiscal_periods(monthly_sales: DataFrame, fy: int) -> DataFrame:
    return monthly_sales.select(
        "region",
        "segment",
        (fiscal_year("order_date") == fy).alias("is_current"),
        fiscal_quarter("order_date").alias("fiscal_quarter"),
        fiscal_month("order_date").alias("fiscal_month"),
        "revenue",
        "order_count",
    )


def aggregate_categories(tables: Tables, fy: int) -> DataFrame:
    """Aggregate `revenue` in `fy` by region, segment, fiscal quarter and category, excluding unknown products."""
    lines = customer_lines(tables, Period.fiscal_year(fy), "region", "segment")
    return (
        with_product(lines, tables.products, "category")
        .groupBy(
            "region",
            "segment",
            fiscal_quarter("order_date").alias("fiscal_quarter"),
            "category",
        )
        .agg(line_sum().alias("revenue"))
    )


def aggregate_customers(customers: DataFrame, fy: int) -> DataFrame:
    """Count customers by region and segment for each fiscal quarter of `fy` and the prior year.

    `customer_count` counts customers registered by quarter end, and `lost` the subset who had churned by
    then. Both are semi-additive: they can be summed across regions and segments but not across time. `churned`
    counts churn dates within the quarter, regardless of registration date.
    """
    cohorts = customers.groupBy(
        "region",
        "segment",
        F.trunc("registration_dt", "quarter").alias("joined_in"),
        F.trunc("churn_dt", "quarter").alias("left_in"),
    ).count()
    period = Period.fiscal_year(fy, with_prior=True)
    quarter_starts = F.sequence(
        date_literal(period.first),
        date_literal(period.last),
        F.expr("INTERVAL 3 MONTHS"),
    )
    quarter_start = F.col("start")
    is_registered = F.col("joined_in") <= quarter_start
    return (
        cohorts.withColumn("start", F.explode(quarter_starts))
        .groupBy(
            "region",
            "segment",
            (fiscal_year(quarter_start) == fy).alias("is_current"),
            fiscal_quarter(quarter_start).alias("fiscal_quarter"),
        )
        .agg(
            total("count", where=is_registered).alias("customer_count"),
            total(
                "count", where=is_registered & (F.col("left_in") <= quarter_start)
            ).alias("lost"),
            total("count", where=F.col("left_in") == quarter_start).alias("churned"),
        )
    )
