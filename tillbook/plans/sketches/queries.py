"""Entry points for the approximate queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import REPORT_YEAR
from tillbook.plans.sketches import buyers, distributions
from tillbook.sources.outputs import Output
from tillbook.sources.tables import load_tables


def approx_unique_buyers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write buyer sketches by fiscal quarter, region and segment; return estimated buyers per filter combination."""
    sketches = buyers.buyer_sketches(load_tables(spark, source))
    return buyers.estimate_unique_buyers(
        Output.for_job(spark, source, output).write("buyer_sketches", sketches)
    )


def approx_category_overlap(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories in `year`."""
    return buyers.estimate_category_overlap(load_tables(spark, source), year)


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate order value percentiles by year and segment."""
    return distributions.estimate_order_value_quantiles(load_tables(spark, source))


def approx_best_sellers(
    spark: SparkSession, source: str, share: float = 0.002
) -> DataFrame:
    """Return the products that appear on the most order lines, with estimated counts."""
    return distributions.estimate_best_sellers(load_tables(spark, source).lines, share)
