"""Revenue forecasts by customer and by region."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import EXACT_DECIMAL_TYPE, safe_divide, zero_if_null
from tillbook.functions.periods import Period, date_literal, month_start
from tillbook.model import REGIONS
from tillbook.operators.sales import completed_sales
from tillbook.plans.predictions.history import (
    customer_snapshots,
    mean_order_value,
    order_rate,
    snapshot_features,
    smoothed_order_value,
)
from tillbook.plans.predictions.regression import fit
from tillbook.plans.revenue.daily import aggregate_daily_sales
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

# Cap on a customer's sample weight, which grows with their order count.
_MAX_WEIGHT = 20

_HALF_LIFE_YEARS = 1.0
# The age of an observation is capped at this many years.
_TREND_YEARS = 20
# The second pass clips daily revenue to within this factor of the initial prediction, plus a noise margin.
_OUTLIER_FACTOR = 2.0


def customer_spend_forecast(tables: Tables, year: int) -> DataFrame:
    """Return predicted and actual revenue in `year` for each customer registered before it began.

    A customer's run rate is their lifetime orders per year times their smoothed order value. A Poisson
    regression trained on the previous year predicts spend as a multiple of that run rate.
    """
    cutoff_dates = [Period.year(year - 2).last, Period.year(year - 1).last]
    sales = completed_sales(tables, Period.until(Period.year(year).last))
    sales = materialize(sales.select("customer_id", "order_date", "net"))
    outcomes = sales.groupBy(
        "customer_id", F.date_sub(F.trunc("order_date", "year"), 1).alias("as_of")
    )
    outcomes = outcomes.agg(F.sum("net").alias("net"))
    snapshots = customer_snapshots(
        tables.customers, sales, cutoff_dates, spend=F.greatest("net", F.lit(0))
    )
    snapshots = materialize(snapshots.join(outcomes, ["customer_id", "as_of"], "left"))

    is_training = F.col("as_of") == date_literal(cutoff_dates[0])
    orders = F.col("orders")
    actual = zero_if_null("net")
    run_rate = order_rate() * smoothed_order_value(mean_order_value(snapshots))
    features = {**snapshot_features(), "has_left": F.col("has_left")}
    multiplier = F.greatest(actual, F.lit(0)) / run_rate
    model = fit(
        snapshots.filter(is_training),
        features,
        multiplier,
        "poisson",
        F.least(orders + 1, F.lit(_MAX_WEIGHT)),
    )
    return snapshots.filter(~is_training).select(
        "customer_id",
        (model.predict(features) * run_rate).alias("predicted_revenue"),
        actual.cast(EXACT_DECIMAL_TYPE).alias("actual_revenue"),
    )


def _build_forecast_calendar(past_sales: DataFrame, horizon: Period) -> DataFrame:
    """Build a date spine covering `horizon` and the first to the last sale date of each earlier month.

    With a continuous spine, a single misdated order could add years of zero revenue to the history.
    """
    month_ranges = past_sales.groupBy(month_start("report_date")).agg(
        F.min("report_date").alias("first"), F.max("report_date").alias("last")
    )
    horizon_range = past_sales.sparkSession.range(1, numPartitions=1).select(
        date_literal(horizon.first), date_literal(horizon.last)
    )
    return (
        month_ranges.select("first", "last")
        .union(horizon_range)
        .select(F.explode(F.sequence("first", "last")).alias("report_date"))
    )


def revenue_forecast(tables: Tables, horizon: Period) -> DataFrame:
    """Return forecast and actual daily revenue per standard region over `horizon`, training on earlier dates.

    The model multiplies a regional baseline by weekday, month and trend factors, weighting recent days most. It is
    fitted twice; the second pass clips outliers such as promotions and closures to a band around the initial fit.
    """
    day = F.col("report_date")
    revenue = F.col("actual_revenue")
    is_training = Period.until(horizon.first - timedelta(1)).holds("report_date")
    sales = materialize(
        aggregate_daily_sales(tables, Period.until(horizon.last)).filter(
            F.col("region").isin(*REGIONS)
        )
    )
    order_value = (
        sales.filter(is_training)
        .agg(safe_divide(F.sum(F.abs("revenue")), F.sum("order_count")))
        .first()[0]
    )
    daily_df = (
        _build_forecast_calendar(sales.filter(is_training), horizon)
        .withColumn("region", F.explode(F.lit(list(REGIONS))))
        .join(sales, ["region", "report_date"], "left")
        .withColumn("actual_revenue", zero_if_null("revenue").cast(EXACT_DECIMAL_TYPE))
    )

    age_years = F.least(
        F.datediff(date_literal(horizon.first), day) / 365, F.lit(_TREND_YEARS)
    )
    features = {
        **{f"region_{code}": F.col("region") == code for code in REGIONS},
        **{f"weekday_{weekday}": F.weekday(day) == weekday for weekday in range(7)},
        **{f"month_{month}": F.month(day) == month for month in range(1, 13)},
        "trend": -age_years,
    }
    # Scale revenue by the mean order value so that its variance approximates that of a Poisson count.
    scale = order_value or 1.0
    label = F.greatest(revenue, F.lit(0)).cast("double") / scale
    weight = F.pow(0.5, age_years / _HALF_LIFE_YEARS)
    initial_fit = fit(
        daily_df.filter(is_training), features, label, "poisson", weight
    ).predict(features)
    margin = 3 * F.sqrt(initial_fit)
    clipped = F.least(
        F.greatest(label, initial_fit / _OUTLIER_FACTOR - margin),
        initial_fit * _OUTLIER_FACTOR + margin,
    )
    forecast = (
        fit(daily_df.filter(is_training), features, clipped, "poisson", weight).predict(
            features
        )
        * scale
    )
    return daily_df.filter(~is_training).select(
        "region", "report_date", forecast.alias("forecast_revenue"), "actual_revenue"
    )
