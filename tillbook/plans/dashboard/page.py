"""The full dashboard page as one JSON record per filter combination, including display labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import labels
from tillbook.operators.frames import union_by_name
from tillbook.plans.dashboard.filters import ALL, FILTERS, QUARTER, QUARTERS

# Maps each chart's dataset to its sort column.
CHARTS = {
    "fiscal_revenue_trend": "fiscal_month",
    "segment_share": "segment",
    "region_revenue": "region",
    "fiscal_churn_trend": "fiscal_quarter",
    "category_revenue": "chart_position",
}


def _segment_labels() -> dict[str, Column]:
    return {
        "name": labels.capitalized(F.col("segment")),
        "customers": labels.count_label(F.col("customer_count")),
        "revenue": labels.lakh_label(F.col("revenue"), 2),
        "aov": labels.rupee_label(F.col("aov")),
        "orders": labels.count_label(F.col("order_count")),
        "churn": F.replace(
            labels.percent_label(F.col("churn_pct")), F.lit(".0%"), F.lit("%")
        ),
        "share": labels.percent_label(F.col("share_pct")),
        "band": F.col("churn_band"),
    }


def _entries(name: str, df: DataFrame, order: str) -> DataFrame:
    """Pack a panel's rows into structs that sort by `order`. Panels with no quarter filter repeat for every option."""
    if QUARTER not in df.columns:
        df = df.withColumn(QUARTER, F.explode(F.lit([ALL, *QUARTERS])))
    return df.select(
        *FILTERS, F.struct(order, *df.drop(order, *FILTERS).columns).alias(name)
    )


def page_records(cards: DataFrame, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Nest `labelled_cards` and the published datasets into `cards`, `charts` and `segments` per filter combination."""
    label_struct = F.struct(
        [label.alias(name) for name, label in _segment_labels().items()]
    )
    entries = [
        _entries("cards", cards, "position"),
        _entries(
            "segments",
            datasets["segment_drilldown"].withColumn("labels", label_struct),
            "segment",
        ),
        *[
            _entries(name, datasets[name], sort_column)
            for name, sort_column in CHARTS.items()
        ],
    ]

    def collect_sorted(name: str) -> Column:
        return F.sort_array(F.collect_list(name)).alias(name)

    charts = F.struct([collect_sorted(name) for name in CHARTS]).alias("charts")
    return (
        union_by_name(entries)
        .groupBy(*FILTERS)
        .agg(collect_sorted("cards"), charts, collect_sorted("segments"))
    )


def page_labels(records: DataFrame) -> DataFrame:
    """Unpivot the display labels in `page_records` into rows of `panel`, `item`, `field` and `label`."""
    return union_by_name(
        records.select(*FILTERS, F.inline(panel))
        .select(
            *FILTERS,
            F.lit(panel).alias("panel"),
            F.col(item_column).alias("item"),
            "labels.*"
        )
        .unpivot([*FILTERS, "panel", "item"], None, "field", "label")
        for panel, item_column in (("cards", "kpi"), ("segments", "segment"))
    )
