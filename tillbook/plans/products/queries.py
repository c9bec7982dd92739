"""Entry points for the product, price and return reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import REPORT_YEAR
from tillbook.plans.products import pricing, rankings, returns
from tillbook.sources.tables import load_tables


def top_products(
    spark: SparkSession, source: str, year: int = REPORT_YEAR, top: int = 10
) -> DataFrame:
    """Return the top products by revenue in each region and category for `year`."""
    return rankings.top_products(load_tables(spark, source), year, top)


def product_abc_classes(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank all products by revenue in `year` and assign ABC classes by cumulative share."""
    return rankings.product_abc_classes(load_tables(spark, source), year)


def discount_cost(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute discount cost and profit for `year`, by category and discount band."""
    return pricing.discount_cost(load_tables(spark, source), year)


def discount_response(spark: SparkSession, source: str) -> DataFrame:
    """Fit a linear regression of quantity on discount for each category."""
    return pricing.discount_response(load_tables(spark, source))


def price_outliers(spark: SparkSession, source: str, factor: int = 3) -> DataFrame:
    """Return lines whose price is positive but far from the product's median price."""
    return pricing.price_outliers(load_tables(spark, source).lines, factor)


def return_rates(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate returned and cancelled orders and their lost revenue by month and category."""
    return returns.return_rates(load_tables(spark, source))
