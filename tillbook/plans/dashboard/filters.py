"""The dashboard's three filters. `all` matches any value, including unexpected ones; other options match exactly."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import EXACT_DECIMAL_TYPE, net_revenue
from tillbook.functions.periods import Period
from tillbook.model import REGIONS, SEGMENTS
from tillbook.operators.frames import build_dimension_grid
from tillbook.operators.sales import completed_orders, with_customer
from tillbook.sources.tables import Tables

ALL = "all"
QUARTERS = ("q1", "q2", "q3", "q4")

REGION, SEGMENT, QUARTER = FILTERS = (
    "region_filter",
    "segment_filter",
    "quarter_filter",
)
_FILTER_OPTIONS = {REGION: REGIONS, SEGMENT: SEGMENTS, QUARTER: QUARTERS}


@dataclass(frozen=True)
class Slice:
    """Selected values for the three filters. A value absent from the data matches no rows."""

    region: str = ALL
    segment: str = ALL
    quarter: str = ALL

    def of(self, dataset: DataFrame) -> DataFrame:
        """Filter a precomputed dataset to this selection and drop its filter columns."""
        for filter_name, value in zip(
            FILTERS, (self.region, self.segment, self.quarter)
        ):
            if filter_name in dataset.columns:
                dataset = dataset.filter(F.col(filter_name) == value)
        return dataset.drop(*FILTERS)


def slice_sales(tables: Tables, fy: int, selection: Slice = Slice()) -> DataFrame:
    """Drill through to the order lines that match a filter selection."""
    customers = tables.customers
    for attribute, value in (
        ("region", selection.region),
        ("segment", selection.segment),
    ):
        if value != ALL:
            customers = customers.filter(F.col(attribute) == value)
    periods = {ALL: Period.fiscal_year(fy)} | {
        name: Period.fiscal_quarter(fy, n) for n, name in enumerate(QUARTERS, 1)
    }
    period = periods.get(selection.quarter)
    orders = completed_orders(tables.orders_in(period)).filter(
        F.lit(period is not None)
    )
    return (
        tables.lines_in(period)
        .join(with_customer(orders, customers), "order_id")
        .select(
            "item_id",
            "order_id",
            "customer_id",
            "product_id",
            "order_date",
            "quantity",
            net_revenue().cast(EXACT_DECIMAL_TYPE).alias("net_revenue"),
        )
    )


def _filter_column(name: str) -> Column:
    return (
        F.concat(F.lit("q"), "fiscal_quarter")
        if name == QUARTER
        else F.col(name.removesuffix("_filter"))
    )


def explode_filter_combinations(df: DataFrame, *filter_names: str) -> DataFrame:
    """Explode each row into one row per matching filter combination. Each filter at most doubles the row count."""
    for name in filter_names:
        value = _filter_column(name)
        options = F.when(
            value.isin(*_FILTER_OPTIONS[name]), F.array(F.lit(ALL), value)
        ).otherwise(F.lit([ALL]))
        df = df.withColumn(name, F.explode(options))
    return df


def build_filter_grid(
    spark: SparkSession, *filter_names: str, **extra_dims
) -> DataFrame:
    """Build one row per filter combination, to union with the aggregates so that empty slices are reported."""
    return build_dimension_grid(
        spark,
        **{name: (ALL, *_FILTER_OPTIONS[name]) for name in filter_names},
        **extra_dims
    )
