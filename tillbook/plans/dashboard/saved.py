"""Dashboard filter presets for use from Python. On the command line, use `slice_sales`."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import REPORT_YEAR
from tillbook.plans.dashboard.queries import slice_sales


def west_standard_festive_sales(
    spark: SparkSession, source: str, fy: int = REPORT_YEAR
) -> DataFrame:
    """Return order lines for the standard segment in the west region in fiscal Q3 (October to December)."""
    return slice_sales(
        spark, source, fy, region="west", segment="standard", quarter="q3"
    )
