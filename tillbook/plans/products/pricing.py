"""Price and discount analysis for order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions.bands import discount_band
from tillbook.functions.money import (
    EXACT_DECIMAL_TYPE,
    MONEY_DECIMAL_TYPE,
    line_sum,
    safe_divide,
)
from tillbook.functions.periods import Period
from tillbook.operators.cleaning import has_valid_price
from tillbook.operators.joins import join_dimension
from tillbook.operators.running import group_sum, sum_before, with_window_measures
from tillbook.operators.sales import completed_lines, with_product
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

# Prices have ten digits, so this width limits each product to 100,000 buckets of 100,000 distinct prices.
_PRICE_BAND = 1000


def discount_cost(tables: Tables, year: int) -> DataFrame:
    """Compute discount cost and profit after full product cost for `year`, by category and discount band."""
    lines = with_product(
        completed_lines(tables, Period.year(year)),
        tables.products,
        "category",
        "cost_price",
    )
    gross = line_sum(discounted=False)
    net = line_sum()
    cost = line_sum("cost_price", discounted=False)
    return lines.groupBy(
        "category", discount_band(F.col("discount_pct")).alias("discount_band")
    ).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        gross.cast(MONEY_DECIMAL_TYPE).alias("gross_revenue"),
        (gross - net).cast(EXACT_DECIMAL_TYPE).alias("discount_given"),
        (net - cost).cast(EXACT_DECIMAL_TYPE).alias("profit"),
    )


def discount_response(tables: Tables) -> DataFrame:
    """Fit `quantity = intercept + slope * discount_pct` by least squares on each category's valid lines.

    Sums are kept as exact integers, so the fit avoids floating-point cancellation and does not depend on
    partitioning. The coefficients are undefined for a category with only one distinct discount.
    """
    is_valid = (
        (F.col("quantity") > 0)
        & has_valid_price()
        & F.col("discount_pct").between(0, 100)
    )
    lines = with_product(
        completed_lines(tables).filter(is_valid), tables.products, "category"
    )
    totals_by_discount = lines.groupBy("category", "discount_pct").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units")
    )

    def exact_sum(term: Column) -> Column:
        return F.sum(term.cast(DecimalType(38, 0)))

    basis_points = F.col("discount_pct") * 100
    count = F.col("lines")
    units = F.col("units")
    n = exact_sum(count)
    sum_x = exact_sum(basis_points * count)
    sum_xx = exact_sum(basis_points * basis_points * count)
    sum_y = exact_sum(units)
    sum_xy = exact_sum(basis_points * units)
    denominator = n * sum_xx - sum_x * sum_x
    return totals_by_discount.groupBy("category").agg(
        F.sum(count).alias("line_count"),
        safe_divide(sum_y * sum_xx - sum_x * sum_xy, denominator).alias("intercept"),
        safe_divide((n * sum_xy - sum_x * sum_y) * 100, denominator).alias("slope"),
    )


def median_prices(lines: DataFrame) -> DataFrame:
    """Compute each product's exact lower median price (`median_price`) from a histogram of its prices."""
    count = F.col("count")
    histogram = with_window_measures(
        lines.groupBy("product_id", "unit_price").count(),
        ["product_id"],
        F.floor(F.col("unit_price").cast("long") / _PRICE_BAND),
        ["unit_price"],
        cheaper=sum_before(count),
        lines=group_sum(count),
    )
    is_median = (F.col("cheaper") * 2 < F.col("lines")) & (
        (F.col("cheaper") + count) * 2 >= F.col("lines")
    )
    return histogram.filter(is_median).select(
        "product_id", F.col("unit_price").alias("median_price")
    )


def price_outliers(lines: DataFrame, factor: int = 3) -> DataFrame:
    """Return lines whose price is valid but more than `factor` times above or below the product's median."""
    valid_lines = lines.filter(has_valid_price())
    price = F.col("unit_price")
    median = F.col("median_price")
    kind = F.when(price > median * factor, "high").when(price * factor < median, "low")
    flagged = join_dimension(
        valid_lines, materialize(median_prices(valid_lines)), "product_id"
    ).withColumn("kind", kind)
    return flagged.dropna(subset="kind").select(
        "item_id", "product_id", "unit_price", "median_price", "kind"
    )
