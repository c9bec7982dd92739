"""Export reports as files for downstream tools."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import line_sum
from tillbook.functions.periods import month_label, month_start
from tillbook.operators.frames import union_by_name
from tillbook.operators.sales import completed_lines, with_product
from tillbook.parallel import run_concurrently
from tillbook.sources.formats import FORMATS
from tillbook.sources.outputs import Output
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables


def monthly_category_revenue(tables: Tables) -> DataFrame:
    """Aggregate line count, units and exact revenue of completed orders by month and category."""
    return (
        with_product(completed_lines(tables), tables.products, "category")
        .groupBy(month_start("order_date").alias("month"), "category")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            line_sum().alias("net_revenue"),
        )
        .withColumn("month", month_label("month"))
    )


def export_in_all_formats(name: str, report: DataFrame, output: Output) -> DataFrame:
    """Compute a report once, export it in every format, and return the rows read back, tagged with `file_format`."""
    materialized = materialize(report)
    exported_dfs = run_concurrently(
        output.spark,
        *[partial(output.write, name, materialized, fmt) for fmt in FORMATS]
    )
    return union_by_name(
        df.select(F.lit(fmt).alias("file_format"), "*")
        for fmt, df in zip(FORMATS, exported_dfs)
    )
