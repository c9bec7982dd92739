"""Tests for model accuracy on held-out data and for leakage of future data."""

import random
from collections.abc import Callable
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows, run_query, collect_rows
from tests.datasets import (
    RowsByTable,
    customer,
    product,
    read_tables,
    make_single_line_orders,
    write_tables,
)
from tillbook.model import REGIONS
from tillbook.plans.predictions import queries
from tillbook.sql_text import expand_subqueries

PURCHASES_SQL = "SELECT DISTINCT customer_id, product_id FROM $product_lines WHERE order_date {} DATE '2024-07-01'"
MEASURES = ["recency_days", "frequency", "monetary"]

# Maps each model to its prediction column and the reference SQL for its remaining columns.
OUTCOMES = {
    queries.churn_prediction: (
        "churn_probability",
        """SELECT customer_id, coalesce(year(churn_dt) = 2024, false) FROM customers
           WHERE year(registration_dt) <= 2023 AND coalesce(year(churn_dt) > 2023, true)""",
    ),
    queries.return_risk: (
        "return_probability",
        """SELECT order_id, status = 'returned' FROM sales_orders
           WHERE status IN ('completed', 'returned') AND order_date >= DATE '2024-07-01'""",
    ),
    queries.customer_spend_forecast: (
        "predicted_revenue",
        """SELECT customer_id, coalesce(sum(net) FILTER (year(order_date) = 2024), 0)
           FROM customers LEFT JOIN $booked_lines USING (customer_id) WHERE year(registration_dt) <= 2023 GROUP BY 1""",
    ),
    queries.revenue_forecast: (
        "forecast_revenue",
        """SELECT region, order_date, coalesce(sum(net), 0)
           FROM (SELECT unnest(['north', 'south', 'east', 'west']) AS region,
                     DATE '2025-01-01' + range::INT AS order_date
                 FROM range(31))
           LEFT JOIN $customer_lines USING (region, order_date) GROUP BY ALL""",
    ),
    queries.customer_clusters: ("cluster_id", "FROM $buyer_values"),
}


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("dataset", ["awkward", "shop", "empty"])
@pytest.mark.parametrize("model", OUTCOMES)
def test_every_row_has_valid_prediction_and_actual_outcome(
    spark, request, model, dataset
):
    source, (prediction_col, expected_sql) = (
        request.getfixturevalue(dataset),
        OUTCOMES[model],
    )
    result_df = model(spark, source)
    assert_same_rows(
        collect_rows(result_df.drop(prediction_col)),
        run_query(source, expand_subqueries(expected_sql)),
    )
    upper_bound = (
        1
        if "probability" in prediction_col
        else 4 if prediction_col == "cluster_id" else 1e12
    )
    assert all(
        0 <= value <= upper_bound
        for (value,) in collect_rows(result_df.select(prediction_col))
    )


@pytest.mark.parametrize(
    ("model", "floor"), [(queries.churn_prediction, 0.62), (queries.return_risk, 0.66)]
)
def test_probabilities_meet_minimum_auc_and_match_observed_rate(
    spark, generated, model, floor
):
    _, probabilities, labels = (
        column for _, column in model(spark, generated("sf0.01")).toPandas().items()
    )
    assert compute_roc_auc(probabilities, labels) >= floor
    assert probabilities.mean() == pytest.approx(labels.mean(), rel=0.25)


def test_spend_forecast_ranks_customers_and_matches_the_total(spark, generated):
    result_pdf = (
        queries.customer_spend_forecast(spark, generated("sf0.01"))
        .toPandas()
        .astype(float)
    )
    assert (
        result_pdf.predicted_revenue.rank().corr(result_pdf.actual_revenue.rank())
        >= 0.58
    )
    assert result_pdf.predicted_revenue.sum() == pytest.approx(
        result_pdf.actual_revenue.sum(), rel=0.15
    )


def test_revenue_forecast_outperforms_prior_month_average(spark, generated):
    source = generated("sf0.1")
    december_avg = dict(
        run_query(
            source,
            expand_subqueries(
                "SELECT region, sum(net) / 31 FROM $customer_lines WHERE month = '2024-12' GROUP BY 1"
            ),
        )
    )
    daily_forecasts = [
        (region, forecast, float(actual))
        for region, _, forecast, actual in collect_rows(
            queries.revenue_forecast(spark, source)
        )
    ]
    total_abs_error = sum(
        abs(forecast - actual) for _, forecast, actual in daily_forecasts
    )
    assert total_abs_error < 0.75 * sum(
        abs(december_avg[region] - actual) for region, _, actual in daily_forecasts
    )


def test_revenue_forecast_learns_weekly_seasonality_despite_revenue_and_date_outliers(
    spark, tmp_path
):
    def get_baseline_revenue(day: date, region: int) -> int:
        return (region + 1) * (300 if day.weekday() == 5 else 100)

    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(731)]
    sales = [
        (region, day, 1, get_baseline_revenue(day, region) / 4)
        for day in days
        for region in range(4)
        for _ in range(4)
    ]
    sales += [(region, "2024-01-10", 1, 5000) for region in range(4)] + [
        (0, "1024-06-01", 1, 25)
    ]
    source = write_tables(
        tmp_path,
        customers=[customer(*pair) for pair in enumerate(REGIONS)],
        **make_single_line_orders(sales),
    )
    for region, day, forecast, _ in collect_rows(
        queries.revenue_forecast(spark, source)
    ):
        assert forecast == pytest.approx(
            get_baseline_revenue(day, REGIONS.index(region)), rel=0.15
        )


def test_within_cluster_variance_is_low(spark, generated):
    result_pdf = queries.customer_clusters(spark, generated("sf0.01")).toPandas()
    features = np.log1p(result_pdf[MEASURES].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(result_pdf.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(result_pdf.cluster_id) == set(range(5))
    assert inertia <= 0.35 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("prices", [[10], [10, 10], [10, 500, 10, 500]])
def test_identical_customers_share_cluster_with_fewer_distinct_points_than_clusters(
    spark, tmp_path, prices
):
    sales = make_single_line_orders(
        (customer_id, "2024-01-01", 1, price)
        for customer_id, price in enumerate(prices)
    )
    clusters_df = queries.customer_clusters(
        spark, write_tables(tmp_path, **sales)
    ).select("monetary", "cluster_id")
    assert_same_rows(
        collect_rows(clusters_df), [(price, int(price > 10)) for price in prices]
    )


def compute_popularity_baseline(source: str) -> tuple[set, dict[int, list[int]]]:
    """Return historical (customer, product) pairs and each customer's top five unpurchased products by popularity."""
    purchases = set(run_query(source, expand_subqueries(PURCHASES_SQL.format("<"))))
    buyer_counts = pd.Series([product_id for _, product_id in purchases]).value_counts()
    ranked_products = sorted(
        buyer_counts.index,
        key=lambda product_id: (-buyer_counts[product_id], product_id),
    )
    return purchases, {
        customer_id: [
            product_id
            for product_id in ranked_products
            if (customer_id, product_id) not in purchases
        ][:5]
        for customer_id in {customer_id for customer_id, _ in purchases}
    }


def test_recommendations_outperform_popularity_baseline(spark, generated):
    source = generated("sf0.01")
    holdout_purchases = set(
        run_query(source, expand_subqueries(PURCHASES_SQL.format(">=")))
    )
    baseline_hits = sum(
        (customer_id, product_id) in holdout_purchases
        for customer_id, product_ids in compute_popularity_baseline(source)[1].items()
        for product_id in product_ids
    )
    recommendations = collect_rows(
        queries.product_recommendations(spark, source).select(
            "customer_id", "product_id"
        )
    )
    assert len(holdout_purchases.intersection(recommendations)) > 1.2 * baseline_hits


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_recommends_available_unpurchased_products_up_to_limit(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    purchases, baseline = compute_popularity_baseline(source)
    recommendations_pdf = (
        queries.product_recommendations(spark, source)
        .toPandas()
        .sort_values("rec_rank")
    )
    assert len(recommendations_pdf) == sum(map(len, baseline.values()))
    assert set(recommendations_pdf.product_id) <= {
        product_id for _, product_id in purchases
    }
    for customer_id, customer_pdf in recommendations_pdf.groupby("customer_id"):
        assert list(customer_pdf.rec_rank) == list(
            range(1, len(baseline[customer_id]) + 1)
        )
        assert (
            customer_pdf.product_id.is_unique
            and customer_pdf.score.is_monotonic_decreasing
        )
        assert not any(
            (customer_id, product_id) in purchases
            for product_id in customer_pdf.product_id
        )


def test_recommendations_fall_back_to_popularity_without_co_purchases(spark, tmp_path):
    rng = random.Random(2)
    sales = [
        (customer_id, "2024-01-01", product_id, 1)
        for customer_id in range(1, 41)
        for product_id in rng.sample(range(40), customer_id)
    ]
    source = write_tables(
        tmp_path, products=map(product, range(40)), **make_single_line_orders(sales)
    )
    expected = [
        (customer_id, rank, product_id)
        for customer_id, product_ids in compute_popularity_baseline(source)[1].items()
        for rank, product_id in enumerate(product_ids, 1)
    ]
    assert_same_rows(
        collect_rows(queries.product_recommendations(spark, source).drop("score")),
        expected,
    )


def test_recovers_simulated_discount_effect_despite_confounding(spark, tmp_path):
    """Basic customers get most discounts and churn most, so a naive comparison would make discounts look harmful."""
    rng = random.Random(4)
    customers, orders, lines = [], [], []
    for key in range(12_000):
        segment = rng.choice(("basic", "premium"))
        has_discount = rng.random() < (0.8 if segment == "basic" else 0.2)
        churn_probability = (
            0.05 if segment == "premium" else 0.3 if has_discount else 0.5
        )
        customers.append(
            customer(
                key,
                segment=segment,
                churned="2024-06-01" if rng.random() < churn_probability else None,
            )
        )
        orders.append((key, key, "2023-09-01", "completed"))
        lines.append((key, key, 1, 1, 100, 10 if has_discount else 0))
    source = write_tables(
        tmp_path, customers=customers, sales_orders=orders, order_items=lines
    )
    effects_pdf = queries.discount_retention_effect(spark, source).toPandas()
    assert sorted(effects_pdf.customer_id) == [
        row[0] for row in customers if row[-1] is None
    ]
    effect_by_segment = effects_pdf.churn_reduction.groupby(
        effects_pdf.customer_id.map(lambda key: customers[key][4])
    ).mean()
    assert dict(effect_by_segment) == pytest.approx(
        {"basic": 0.2, "premium": 0.0}, abs=0.04
    )


def make_churn_dataset(
    churn_probability_fn: Callable[[int, bool], float],
) -> RowsByTable:
    """Generate customers, orders and randomly discounted lines, sampling churn using `churn_probability_fn`."""
    rng = random.Random(5)
    customers = []
    orders = []
    lines = []
    for customer_id in range(10_000):
        discounts = []
        for day in range(1, rng.randint(2, 6)):
            orders.append(
                (
                    len(orders),
                    customer_id,
                    date(2023, rng.randint(7, 12), day),
                    "completed",
                )
            )
            for _ in range(rng.randint(1, 4)):
                discounts.append(10 * (rng.random() < 0.1))
                lines.append((len(lines), orders[-1][0], 1, 1, 100, discounts[-1]))
        has_churned = rng.random() < churn_probability_fn(
            len(discounts), any(discounts)
        )
        customers.append(
            customer(customer_id, churned="2024-06-01" if has_churned else None)
        )
    return {"customers": customers, "sales_orders": orders, "order_items": lines}


def test_discount_effect_is_independent_of_line_order(spark, tmp_path):
    tables = make_churn_dataset(
        lambda line_count, has_discount: 0.3 if has_discount else 0.5
    )
    effects = collect_rows(
        queries.discount_retention_effect(spark, write_tables(tmp_path / "a", **tables))
    )
    assert np.mean([row[-1] for row in effects]) == pytest.approx(0.2, abs=0.03)

    new_ids = random.Random(6).sample(range(10**6), len(tables["order_items"]))
    tables["order_items"] = [
        (item_id, *line[1:]) for item_id, line in zip(new_ids, tables["order_items"])
    ]
    assert_same_rows(
        collect_rows(
            queries.discount_retention_effect(
                spark, write_tables(tmp_path / "b", **tables)
            )
        ),
        effects,
    )


def test_no_discount_effect_when_churn_depends_only_on_purchase_volume(spark, tmp_path):
    source = write_tables(
        tmp_path,
        **make_churn_dataset(lambda line_count, has_discount: 0.8 * 0.85**line_count),
    )
    effects_pdf = queries.discount_retention_effect(spark, source).toPandas()
    assert effects_pdf.churn_reduction.mean() == pytest.approx(0, abs=0.02)


@pytest.mark.parametrize(
    "model", [queries.churn_prediction, queries.customer_spend_forecast]
)
def test_eighteen_month_old_order_affects_prediction(spark, sample, tmp_path, model):
    tables = read_tables(sample)
    lapsed_id = 10**12
    never_ordered_id = 10**12 + 1
    tables["customers"] += [customer(lapsed_id), customer(never_ordered_id)]
    tables["sales_orders"].append((lapsed_id, lapsed_id, "2022-06-30", "completed"))
    tables["order_items"].append((lapsed_id, lapsed_id, 1, 1, 5000, 0))
    predictions = {
        customer_id: value
        for customer_id, value, _ in collect_rows(
            model(spark, write_tables(tmp_path, **tables))
        )
    }
    assert predictions[lapsed_id] != pytest.approx(
        predictions[never_ordered_id], rel=0.01
    )


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_discount_effects_cover_all_retained_customers(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    effects = collect_rows(queries.discount_retention_effect(spark, source))
    retained_customers_sql = """
        SELECT customer_id FROM customers
        WHERE year(registration_dt) <= 2024 AND coalesce(year(churn_dt) > 2024, true)"""
    assert_same_rows(
        [row[:1] for row in effects], run_query(source, retained_customers_sql)
    )
    assert all(
        0 < control_prob < 1 and 0 < treated_prob < 1
        for _, control_prob, treated_prob, _ in effects
    )


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (queries.churn_prediction, date(2024, 1, 1), "churned"),
        (queries.customer_spend_forecast, date(2024, 1, 1), "actual_revenue"),
        (queries.revenue_forecast, date(2025, 1, 1), "actual_revenue"),
        (queries.product_recommendations, date(2024, 7, 1), "none"),
    ],
)
def test_predictions_do_not_depend_on_post_cutoff_data(
    spark, sample, tmp_path, model, cutoff, outcome
):
    tables = read_tables(sample)
    tables["sales_orders"] = [
        order for order in tables["sales_orders"] if order[2] < cutoff
    ]
    tables["customers"] = [
        (*row[:6], None, row[7] if row[7] and row[7] < cutoff else None)
        for row in tables["customers"]
    ]
    history_only_df = model(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        collect_rows(history_only_df.drop(outcome)),
        collect_rows(model(spark, sample).drop(outcome)),
    )


def test_return_risk_has_no_label_leakage_from_scored_orders(spark, sample, tmp_path):
    flipped_statuses = {"completed": "returned", "returned": "completed"}
    tables = read_tables(sample)
    tables["sales_orders"] = [
        (
            order_id,
            customer_id,
            order_date,
            (
                flipped_statuses.get(status, status)
                if order_date >= queries.MID_YEAR
                else status
            ),
        )
        for order_id, customer_id, order_date, status in tables["sales_orders"]
    ]
    flipped_df = queries.return_risk(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        collect_rows(flipped_df.drop("returned")),
        collect_rows(queries.return_risk(spark, sample).drop("returned")),
    )
