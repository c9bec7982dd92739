"""Dashboard cards, charts and table, built from the aggregates in `cells`. Rounding is half away from zero."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import labels, money
from tillbook.functions.bands import churn_band
from tillbook.functions.money import EXACT_DECIMAL_TYPE, LAKH, THOUSAND, total
from tillbook.functions.periods import fiscal_month_name
from tillbook.operators.frames import union_by_name, top_n_per_group
from tillbook.plans.dashboard.filters import (
    ALL,
    FILTERS,
    QUARTER,
    REGION,
    SEGMENT,
    build_filter_grid,
    explode_filter_combinations,
)


def _slice_measures(in_year: Column, suffix: str = "") -> list[Column]:
    """Build a slice's aggregate expressions. For a full year, sales sum over all quarters; customer counts use Q4."""
    at_period_end = in_year & ((F.col(QUARTER) != ALL) | (F.col("fiscal_quarter") == 4))
    return [
        total("revenue", where=in_year)
        .cast(EXACT_DECIMAL_TYPE)
        .alias(f"revenue{suffix}"),
        total("order_count", where=in_year).alias(f"order_count{suffix}"),
        total("customer_count", where=at_period_end).alias(f"customer_count{suffix}"),
        total("lost", where=at_period_end).alias(f"lost{suffix}"),
    ]


def _aggregate_slices(sales: DataFrame, customer_counts: DataFrame) -> DataFrame:
    combined = union_by_name(
        [
            explode_filter_combinations(
                union_by_name([sales, customer_counts]), *FILTERS
            ),
            build_filter_grid(sales.sparkSession, *FILTERS),
        ]
    )
    is_current = F.col("is_current")
    return combined.groupBy(*FILTERS).agg(
        *_slice_measures(is_current), *_slice_measures(~is_current, "_prior")
    )


def _slice_revenue_by(df: DataFrame, dimension: str) -> DataFrame:
    grouped = explode_filter_combinations(df, *FILTERS).groupBy(*FILTERS, dimension)
    return grouped.agg(total("revenue").cast(EXACT_DECIMAL_TYPE).alias("revenue"))


def _with_revenue_share(df: DataFrame) -> DataFrame:
    df = df.withColumn(
        "slice_revenue", F.sum("revenue").over(Window.partitionBy(*FILTERS))
    )
    share = money.rounded_percent("revenue", "slice_revenue", 0).cast("long")
    return df.withColumn("share_pct", share).drop("slice_revenue")


def dashboard_cube(sales: DataFrame, customer_counts: DataFrame) -> DataFrame:
    """Build the lookup table of unrounded revenue, orders, AOV, customers and churn per filter combination."""
    return _aggregate_slices(sales, customer_counts).select(
        *FILTERS,
        "revenue",
        "order_count",
        money.safe_divide("revenue", "order_count").alias("aov"),
        "customer_count",
        money.percent("lost", "customer_count").alias("churn_pct"),
    )


def _card_fractions(suffix: str) -> dict[str, Column]:
    """Express each KPI as a numerator and denominator, so its delta can be rounded without floating-point error."""
    revenue, order_count, customer_count, lost_count = (
        F.col(name + suffix)
        for name in ("revenue", "order_count", "customer_count", "lost")
    )
    one = F.lit(1)
    fractions = {
        "revenue": (revenue, one),
        "orders": (order_count, one),
        "aov": (revenue, order_count),
        "churn": (lost_count * 100, customer_count),
        "active_customers": (customer_count - lost_count, one),
    }
    return {
        kpi: F.struct(
            numerator.cast(EXACT_DECIMAL_TYPE).alias("top"),
            denominator.cast("long").alias("bottom"),
        )
        for kpi, (numerator, denominator) in fractions.items()
    }


def _build_cards(sales: DataFrame, customer_counts: DataFrame) -> DataFrame:
    """Build the `kpi_cards` columns, plus each card's `position` and its current value as the exact fraction `now`."""
    current_kpis = _card_fractions("")
    prior_kpis = _card_fractions("_prior")
    cards = [
        F.struct(
            F.lit(kpi).alias("kpi"),
            current_kpis[kpi].alias("now"),
            prior_kpis[kpi].alias("then"),
        )
        for kpi in current_kpis
    ]
    current = F.col("now")
    prior = F.col("then")
    is_churn = F.col("kpi") == "churn"
    delta_numerator = (
        current.top * prior.bottom - prior.top * current.bottom
    ) * F.when(is_churn, 1).otherwise(100)
    delta_denominator = (
        F.when(is_churn, prior.bottom).otherwise(prior.top) * current.bottom
    )
    return (
        _aggregate_slices(sales, customer_counts)
        .select(*FILTERS, F.posexplode(F.array(cards)).alias("position", "card"))
        .select(*FILTERS, "position", "card.*")
        .withColumns({"gain": delta_numerator, "yardstick": delta_denominator})
        .select(
            *FILTERS,
            "position",
            "kpi",
            "now",
            money.safe_divide(current.top, current.bottom).alias("current_value"),
            money.safe_divide(prior.top, prior.bottom).alias("prior_value"),
            money.rounded_ratio("gain", "yardstick", 1).alias("delta"),
        )
        .withColumn("direction", labels.direction(F.col("delta")))
    )


def kpi_cards(sales: DataFrame, customer_counts: DataFrame) -> DataFrame:
    """Compare the five KPIs year over year. `delta` is a percent change, or percentage points for churn."""
    return _build_cards(sales, customer_counts).drop("position", "now")


def labelled_cards(sales: DataFrame, customer_counts: DataFrame) -> DataFrame:
    """Return `kpi_cards` with each card's `position` and display `labels` for its value and delta."""
    kpi = F.col("kpi")
    numerator = F.col("now.top")
    denominator = F.col("now.bottom")
    value_label = (
        F.when(kpi == "revenue", labels.lakh_label(numerator))
        .when(
            kpi == "aov",
            labels.rupee_label(money.rounded_ratio(numerator, denominator, 0)),
        )
        .when(
            kpi == "churn",
            labels.percent_label(money.rounded_ratio(numerator, denominator, 1)),
        )
        .otherwise(labels.count_label(numerator))
    )
    label_struct = F.struct(
        value_label.alias("value"), labels.card_label(F.col("delta")).alias("delta")
    )
    return (
        _build_cards(sales, customer_counts)
        .withColumn("labels", label_struct)
        .drop("now")
    )


def fiscal_revenue_trend(sales: DataFrame) -> DataFrame:
    """Return current and prior-year revenue in thousands for all 12 fiscal months, per region and segment filter."""
    month_grid = build_filter_grid(
        sales.sparkSession, REGION, SEGMENT, fiscal_month=range(1, 13)
    )
    is_current = F.col("is_current")
    return (
        union_by_name([explode_filter_combinations(sales, REGION, SEGMENT), month_grid])
        .groupBy(REGION, SEGMENT, "fiscal_month")
        .agg(
            fiscal_month_name(F.col("fiscal_month")).alias("month_name"),
            money.safe_divide(total("revenue", where=is_current), THOUSAND).alias(
                "current_k"
            ),
            money.safe_divide(total("revenue", where=~is_current), THOUSAND).alias(
                "prior_k"
            ),
        )
    )


def segment_share(sales: DataFrame) -> DataFrame:
    """Return each segment's revenue and whole-percent share of its slice. Rounded shares may not sum to 100."""
    return _with_revenue_share(_slice_revenue_by(sales.filter("is_current"), "segment"))


def region_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue in lakhs by region for each slice, keeping only regions with positive revenue."""
    regions = _slice_revenue_by(sales.filter("is_current"), "region").filter(
        F.col("revenue") > 0
    )
    return regions.select(
        *FILTERS,
        "region",
        labels.capitalized(F.col("region")).alias("region_label"),
        money.scale_to_units("revenue", LAKH, 1).alias("revenue_lakh"),
    )


def fiscal_churn_trend(customer_counts: DataFrame) -> DataFrame:
    """Return churn per fiscal quarter as a percentage of customers registered by year end, or 0 if none churned."""
    quarter_grid = build_filter_grid(
        customer_counts.sparkSession, REGION, SEGMENT, fiscal_quarter=range(1, 5)
    )
    year_end_count = F.max(
        F.when(F.col("fiscal_quarter") == 4, F.col("customer_count"))
    )
    churn_rate = F.when(F.col("churned") == 0, 0).otherwise(
        money.rounded_percent("churned", "total_base", 1)
    )
    return (
        union_by_name(
            [
                explode_filter_combinations(
                    customer_counts.filter("is_current"), REGION, SEGMENT
                ),
                quarter_grid,
            ]
        )
        .groupBy(REGION, SEGMENT, "fiscal_quarter")
        .agg(
            total("churned").alias("churned"),
            total("customer_count").alias("customer_count"),
        )
        .withColumn(
            "total_base", year_end_count.over(Window.partitionBy(REGION, SEGMENT))
        )
        .withColumn("churn_rate_pct", churn_rate)
        .drop("customer_count")
    )


def category_revenue(categories: DataFrame, top: int = 5) -> DataFrame:
    """Return the `top` categories by revenue in each slice, with revenue in lakhs."""
    order_by = (F.desc("revenue"), "category")
    top_categories = top_n_per_group(
        _slice_revenue_by(categories, "category"),
        FILTERS,
        order_by,
        top,
        "chart_position",
    )
    return top_categories.withColumn(
        "revenue_lakh", money.scale_to_units("revenue", LAKH, 1)
    ).drop("revenue")


def with_churn_band(df: DataFrame, low: float = 12, high: float = 18) -> DataFrame:
    """Add `churn_band` to the lookup or segment table by bucketing `churn_pct` at the `low` and `high` thresholds."""
    return df.withColumn("churn_band", churn_band(F.col("churn_pct"), low, high))


def segment_drilldown(sales: DataFrame, customer_counts: DataFrame) -> DataFrame:
    """Return sales and churn metrics by segment for each slice. Customer counts include those with no orders."""
    exploded = explode_filter_combinations(
        union_by_name([sales, customer_counts]), *FILTERS
    )
    segments = exploded.groupBy(*FILTERS, "segment").agg(
        *_slice_measures(F.col("is_current"))
    )
    segments = segments.withColumns(
        {
            "aov": money.rounded_ratio("revenue", "order_count", 0).cast("long"),
            "churn_pct": money.rounded_percent("lost", "customer_count", 1),
        }
    )
    return _with_revenue_share(with_churn_band(segments)).select(
        *FILTERS,
        "segment",
        "customer_count",
        "revenue",
        "aov",
        "order_count",
        "churn_pct",
        "churn_band",
        "share_pct",
    )


def format_report(sales: DataFrame) -> DataFrame:
    """Format revenue, orders, AOV and growth as display labels for each region and segment with sales."""
    is_current = F.col("is_current")
    revenue = F.col("revenue")
    totals = sales.groupBy("region", "segment").agg(
        total("revenue", where=is_current).alias("revenue"),
        total("revenue", where=~is_current).alias("revenue_prior"),
        total("order_count", where=is_current).alias("order_count"),
    )
    growth = money.growth_pct(revenue, "revenue_prior", 1)
    label_specs = {
        "lakh": (revenue, labels.lakh_label),
        "thousand": (revenue, labels.thousand_label),
        "orders": (F.col("order_count"), labels.count_label),
        "aov": (money.rounded_ratio(revenue, "order_count", 0), labels.rupee_label),
        "growth": (growth, labels.growth_label),
        "card": (growth, labels.card_label),
    }
    value_columns = [value.alias(name) for name, (value, _) in label_specs.items()]
    report = totals.filter(F.col("order_count") > 0).select(
        "region", "segment", *value_columns
    )
    return labels.with_labels(
        report, {name: formatter for name, (_, formatter) in label_specs.items()}
    ).drop(*label_specs)
