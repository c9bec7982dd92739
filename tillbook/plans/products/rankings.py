"""Product revenue rankings. Lines are aggregated per product before joining the products table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import line_sum, percent, zero_if_null
from tillbook.functions.periods import Period
from tillbook.operators.frames import top_n_per_group
from tillbook.operators.running import (
    group_sum,
    sum_before,
    with_global_window_measures,
)
from tillbook.operators.sales import completed_lines, customer_lines
from tillbook.sources.tables import Tables


def top_products(tables: Tables, year: int, top: int = 10) -> DataFrame:
    """Return the `top` products by revenue in `year` per region and category, with units and distinct buyers."""
    product_sales = (
        customer_lines(tables, Period.year(year), "region")
        .groupBy("region", "product_id")
        .agg(
            zero_if_null(line_sum()).alias("net_revenue"),
            F.sum("quantity").alias("units"),
            F.count_distinct("customer_id").alias("buyers"),
        )
        .join(tables.products.withColumnRenamed("name", "product_name"), "product_id")
    )
    ranked = top_n_per_group(
        product_sales,
        ["region", "category"],
        [F.desc("net_revenue"), "product_id"],
        top,
        "sales_rank",
    )
    return ranked.select(
        "region",
        "category",
        "product_id",
        "sales_rank",
        "product_name",
        "net_revenue",
        "units",
        "buyers",
    )


def product_abc_classes(
    tables: Tables, year: int, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank all products by revenue in `year` and classify each as A, B or C.

    A product is A if higher-ranked products account for under `a_pct` of all positive revenue, or B if under `b_pct`.
    Products without positive revenue are C and have a null cumulative share.
    """
    product_sales = (
        completed_lines(tables, Period.year(year))
        .groupBy("product_id")
        .agg(line_sum().alias("net"))
    )
    revenue = F.col("net_revenue")
    all_products = tables.products.join(product_sales, "product_id", "left")
    ranked = with_global_window_measures(
        all_products.select("product_id", zero_if_null("net").alias("net_revenue")),
        [revenue.desc(), "product_id"],
        products_before=sum_before(F.lit(1)),
        revenue_before=sum_before(revenue),
        earned=group_sum(F.when(revenue > 0, revenue)),
    )
    preceding_revenue = F.col("revenue_before")
    total_positive_revenue = F.col("earned")
    abc_class = (
        F.when(revenue <= 0, "C")
        .when(preceding_revenue * 100 < total_positive_revenue * a_pct, "A")
        .when(preceding_revenue * 100 < total_positive_revenue * b_pct, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "net_revenue",
        (F.col("products_before") + 1).alias("sales_rank"),
        F.when(
            revenue > 0, percent(preceding_revenue + revenue, total_positive_revenue)
        ).alias("cumulative_pct"),
        abc_class.alias("abc_class"),
    )
