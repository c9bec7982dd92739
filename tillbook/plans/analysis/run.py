"""End-to-end analysis job: data quality checks, KPIs, the segment table and the chart series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import labels
from tillbook.functions.periods import Period
from tillbook.model import CUSTOMERS
from tillbook.operators.sales import filter_by_period
from tillbook.parallel import run_concurrently
from tillbook.plans.analysis import charts, kpis
from tillbook.plans.analysis.fact import cleaned_summaries
from tillbook.plans.quality.cleaning import removal_counts
from tillbook.plans.quality.profile import null_profile, row_counts
from tillbook.sources.outputs import Output
from tillbook.sources.tables import Tables


def kpi_summary(headline: DataFrame) -> DataFrame:
    """Unpivot `headline_kpis` into five rows of display text: `kpi`, `value` and, where applicable, `yoy`."""
    kpi_labels = [
        (
            "Total Revenue",
            labels.lakh_label(F.col("revenue"), 2),
            labels.growth_label(F.col("revenue_yoy_pct")),
        ),
        (
            "Total Orders",
            labels.count_label(F.col("order_count")),
            labels.growth_label(F.col("orders_yoy_pct")),
        ),
        ("Avg Order Value", labels.rupee_label(F.col("aov")), None),
        ("Churn Rate", labels.percent_label(F.col("churn_rate_pct")), None),
        ("Active Customers", labels.count_label(F.col("active_customers")), None),
    ]
    kpi_structs = [
        F.struct(F.lit(kpi).alias("kpi"), value.alias("value"), F.lit(yoy).alias("yoy"))
        for kpi, value, yoy in kpi_labels
    ]
    return headline.select(F.inline(F.array(kpi_structs)))


def _write_kpis(tables: Tables, output: Output, year: int) -> DataFrame:
    """Write all outputs derived from a single rollup of two years of cleaned orders, and return the headline KPIs."""
    sales, categories = cleaned_summaries(tables, Period.year(year, with_prior=True))
    categories = filter_by_period(categories, Period.year(year)).withColumnRenamed(
        "net", "net_revenue"
    )
    written = output.write_all(
        {
            "kpis": kpis.headline_kpis(sales, tables.customers, year),
            "segment_table": kpis.segment_kpis(sales, tables.customers, year),
            "charts/monthly_trend": charts.monthly_trend(sales, tables.customers, year),
            "charts/top_categories": charts.top_categories(categories),
        }
    )
    output.write_all(
        {
            "kpi_summary": kpi_summary(written["kpis"]),
            "charts/segment_revenue": charts.segment_revenue_ranking(
                written["segment_table"]
            ),
        }
    )
    return written["kpis"]


def run_analysis(tables: Tables, output: Output, year: int) -> DataFrame:
    """Write the KPIs, the segment table, the series under `charts/` and the data quality checks under `checks/`.

    Returns the row of headline KPIs as written.
    """
    independent_outputs = {
        "checks/table_sizes": row_counts(tables.stored()),
        "checks/customer_nulls": null_profile({CUSTOMERS.name: tables.customers}),
        "checks/rows_removed": removal_counts(tables),
        "charts/churn_by_quarter": charts.churn_seasonality(tables.customers),
    }
    headline, _ = run_concurrently(
        output.spark,
        lambda: _write_kpis(tables, output, year),
        lambda: output.write_all(independent_outputs),
    )
    return headline
