"""Revenue reports by month, region, segment and category.

In these reports `avg_order_value` is the mean value of an order *line*. The mean per order is called `aov`
everywhere in the library. Halves round away from zero.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.periods import Period, month_label, month_start
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import join_dimension
from tillbook.operators.sales import (
    category_sales,
    completed_lines,
    completed_orders,
    truncate_to_month,
    filter_by_period,
    compute_rollups,
    sales_with_buyers,
    with_customer,
    with_product,
)
from tillbook.sizing import limit_task_size
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables


def monthly_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, revenue and mean line value by month, region and segment, without rounding.

    The accounting year for these reports ends in December, so `fiscal_year` is the calendar year.
    """
    monthly_sales = sales_with_buyers(
        sales.filter("has_lines"),
        customers,
        "region",
        "segment",
        start=month_start("order_date"),
    )
    return monthly_sales.select(
        month_label("start").alias("month"),
        F.year("start").alias("fiscal_year"),
        F.month("start").alias("month_num"),
        "region",
        "segment",
        F.col("order_count").alias("total_orders"),
        F.col("buyers").alias("unique_customers"),
        F.col("net").cast(money.EXACT_DECIMAL_TYPE).alias("net_revenue"),
        money.safe_divide("net", "valued_lines").alias("avg_order_value"),
    )


def year_column(year: int) -> str:
    """Return the name of the `yoy_revenue` column for `year`, e.g. `rev_fy24` for 2024."""
    return f"rev_fy{year % 100:02d}"


def yoy_revenue(sales: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Return monthly revenue for `year` and the prior year, with year-over-year growth.

    Every month number that ever had sales gets a row, with 0 for a year in which it had none.
    """
    current_col = year_column(year)
    prior_col = year_column(year - 1)

    def sum_revenue(target_year: int) -> Column:
        return F.sum(
            F.when(F.year("order_date") == target_year, F.col("net")).otherwise(0)
        )

    return (
        with_customer(sales.filter("has_lines"), customers)
        .groupBy(F.month("order_date").alias("month_num"))
        .agg(
            sum_revenue(year).alias(current_col), sum_revenue(year - 1).alias(prior_col)
        )
        .withColumn("yoy_growth_pct", money.growth_pct(current_col, prior_col, 2))
        .orderBy("month_num")
    )


def _summarize_performance(
    sales: DataFrame, customers: DataFrame, year: int, group_col: str
) -> DataFrame:
    totals = sales_with_buyers(
        filter_by_period(sales, Period.year(year)), customers, group_col
    )
    totals = totals.withColumn("all_net", F.sum("net").over(Window.partitionBy()))
    return totals.select(
        group_col,
        F.col("order_count").alias("total_orders"),
        F.col("buyers").alias("total_customers"),
        F.round("net", 2).cast(money.MONEY_DECIMAL_TYPE).alias("net_revenue"),
        money.rounded_ratio("net", "valued_lines", 2).alias("avg_order_value"),
        money.rounded_percent("net", "all_net", 2).alias("revenue_share_pct"),
    ).orderBy(F.desc("net_revenue"), group_col)


def region_performance(sales: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Rank regions by revenue in `year`, with orders, buyers and revenue share. Excludes orders without lines."""
    return _summarize_performance(sales.filter("has_lines"), customers, year, "region")


def segment_performance(sales: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Rank segments by revenue in `year`, with buyers, orders and revenue share. Keeps orders without lines."""
    return _summarize_performance(sales, customers, year, "segment").select(
        "segment",
        "total_customers",
        "total_orders",
        "net_revenue",
        "avg_order_value",
        "revenue_share_pct",
    )


def _profit_amounts(sum_fn: Callable[..., Column]) -> dict[str, Column]:
    """Build the aggregates that `rank_categories` needs besides `net`. The lines must include `cost_price`."""
    markup = "unit_price - cost_price"
    return {
        "profit": sum_fn(markup),
        "markup": sum_fn(markup, discounted=False),
        "gross": sum_fn(discounted=False),
    }


def rank_categories(totals: DataFrame, top: int = 10) -> DataFrame:
    """Build the `category_profitability` report from per-category order, unit and amount totals."""
    categories = totals.select(
        "category",
        "total_orders",
        "units_sold",
        F.col("net").cast(money.MONEY_DECIMAL_TYPE).alias("net_revenue"),
        F.col("profit").cast(money.MONEY_DECIMAL_TYPE).alias("gross_profit"),
        money.rounded_percent("markup", "gross", 2).alias("margin_pct"),
    )
    return categories.orderBy(F.desc("net_revenue"), "category").limit(top)


def category_profitability(tables: Tables, year: int, top: int = 10) -> DataFrame:
    """Return the `top` categories by revenue in `year`, with orders, units, gross profit and margin.

    Gross profit applies a line's discount to its cost as well as its price, so it is not revenue minus cost.
    The margin is computed before discounts, so it is not profit over revenue. `discount_cost` gives the profit
    after full cost.
    """
    lines = with_product(
        completed_lines(tables, Period.year(year)),
        tables.products,
        "category",
        "cost_price",
    )
    counts = {
        "total_orders": F.count_distinct("order_id"),
        "units_sold": F.sum("quantity"),
    }
    measures = {**counts, "net": money.line_sum(), **_profit_amounts(money.line_sum)}
    with limit_task_size(tables.lines):
        totals = materialize(
            lines.groupBy("category").agg(
                *[m.alias(name) for name, m in measures.items()]
            )
        )
    return rank_categories(totals, top)


def build_booked_summaries(
    tables: Tables, year: int, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return sales by customer and month, and category totals for `year`, from a single join of lines and orders."""
    products = tables.products.select("product_id", "category", "cost_price")
    lines = join_dimension(tables.lines_in(period), products, "product_id", "left")
    joined = truncate_to_month(completed_orders(tables.orders_in(period))).join(
        lines.hint("merge"), "order_id", "left"
    )
    amounts = _profit_amounts(money.line_subtotal)
    sales = category_sales(
        joined, ["customer_id", "order_date"], units_sold=F.sum("quantity"), **amounts
    )
    by_customer, by_category = compute_rollups(
        sales.withColumn("order_year", F.year("order_date")),
        [["customer_id", "order_date", "has_lines"], ["category", "order_year"]],
        F.count("*").alias("total_orders"),
        F.sum("units_sold").alias("units_sold"),
        # Only the category rollup needs these. Mask them before summing to keep them out of the large customer shuffle.
        *[
            money.subtotal_sum(name, where=F.grouping("category") == 0).alias(name)
            for name in amounts
        ],
    )
    return by_customer, by_category.filter(
        F.isnotnull("category") & (F.col("order_year") == year)
    )


def _build_ranking_rows(tables: Tables, year: int) -> DataFrame:
    customer_sales, category_totals = build_booked_summaries(
        tables, year, Period.year(year)
    )
    reports = {
        "region": region_performance(customer_sales, tables.customers, year),
        "segment": segment_performance(customer_sales, tables.customers, year),
        "category": rank_categories(category_totals),
    }
    return union_by_name(
        report.select(
            F.lit(name).alias("report"),
            F.col(name).alias("group_value"),
            "total_orders",
            "net_revenue",
        )
        for name, report in reports.items()
    )


def league_tables(tables: Tables, year: int) -> DataFrame:
    """Return the revenue rankings of regions, segments and the top ten categories for `year` in one DataFrame."""
    with limit_task_size(tables.lines_in(Period.year(year))):
        totals = materialize(_build_ranking_rows(tables, year))
    rank = F.row_number().over(
        Window.partitionBy("report").orderBy(F.desc("net_revenue"), "group_value")
    )
    return totals.select(
        "report",
        "group_value",
        rank.alias("report_position"),
        "total_orders",
        "net_revenue",
    )
