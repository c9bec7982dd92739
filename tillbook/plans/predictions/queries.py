"""Entry points for the predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import Period
from tillbook.model import REPORT_YEAR
from tillbook.plans.predictions import (
    churn,
    clusters,
    forecasts,
    recommendations,
    returns,
)
from tillbook.sources.tables import load_tables

MID_YEAR = date(REPORT_YEAR, 7, 1)


def churn_prediction(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Predict the probability of churn during `year` for each customer active at the start of it."""
    return churn.churn_prediction(load_tables(spark, source), year)


def discount_retention_effect(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate how much a discount would reduce churn risk for each customer active at the end of `year`."""
    return churn.discount_retention_effect(load_tables(spark, source), year)


def customer_spend_forecast(
    spark: SparkSession, source: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Forecast each customer's revenue for `year` from their prior history."""
    return forecasts.customer_spend_forecast(load_tables(spark, source), year)


def revenue_forecast(
    spark: SparkSession, source: str, year: int = REPORT_YEAR + 1, month: int = 1
) -> DataFrame:
    """Forecast each region's daily revenue for one month from prior history."""
    return forecasts.revenue_forecast(
        load_tables(spark, source), Period.months(year, month, 1)
    )


def return_risk(
    spark: SparkSession, source: str, scored_from: date = MID_YEAR
) -> DataFrame:
    """Predict the return probability of each order placed on or after `scored_from`."""
    return returns.return_risk(load_tables(spark, source), scored_from)


def customer_clusters(
    spark: SparkSession, source: str, year: int = REPORT_YEAR, count: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and spend as of the end of `year`."""
    return clusters.customer_clusters(
        load_tables(spark, source), Period.year(year).last, count
    )


def product_recommendations(
    spark: SparkSession, source: str, before: date = MID_YEAR, top: int = 5
) -> DataFrame:
    """Recommend products that each buyer has not purchased yet."""
    return recommendations.product_recommendations(
        load_tables(spark, source), before, top
    )
