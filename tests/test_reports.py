"""Test the standard reports against hand-calculated results for `make_small_dataset`."""

from decimal import Decimal as D

from tests.comparison import assert_same_rows, collect_rows, read_parquet_rows
from tests.datasets import customer, product, make_single_line_orders, write_tables
from tillbook.plans.reports import queries


def test_yoy_revenue_includes_months_present_in_only_one_year(spark, shop):
    assert collect_rows(queries.yoy_revenue(spark, shop)) == [
        (1, D("2219.045"), 1000, D("121.90")),
        (2, 1425, 0, None),
        (3, 850, 0, None),
        (4, 0, 900, -100),
    ]


def test_yoy_revenue_column_names_match_requested_year(spark, shop):
    yoy_2023_df = queries.yoy_revenue(spark, shop, year=2023)
    assert yoy_2023_df.columns == [
        "month_num",
        "rev_fy23",
        "rev_fy22",
        "yoy_growth_pct",
    ]
    assert collect_rows(yoy_2023_df)[0] == (1, 1000, 0, None)


def test_monthly_revenue_is_null_when_all_line_amounts_are_null(spark, tmp_path):
    orders = [(1, 1, "2024-05-01", "completed"), (2, 1, "2021-06-01", "completed")]
    lines = [(1, 1, 1, 1, 10, None), (2, 2, 1, 1, 10, 0)]
    source = write_tables(
        tmp_path, customers=[customer(1)], sales_orders=orders, order_items=lines
    )
    assert collect_rows(queries.yoy_revenue(spark, source)) == [
        (5, None, 0, None),
        (6, 0, 0, None),
    ]


def test_region_performance_averages_per_line_and_rounds_half_up(spark, shop):
    assert collect_rows(queries.region_performance(spark, shop)) == [
        ("north", 3, 2, D("3644.05"), D("728.81"), D("81.09")),
        ("south", 1, 1, 850, 850, D("18.91")),
    ]


def test_segment_performance_counts_orders_without_lines(spark, shop):
    assert collect_rows(queries.segment_performance(spark, shop)) == [
        ("premium", 2, 4, D("3069.05"), D("767.26"), D("68.29")),
        ("standard", 1, 1, 1425, D("712.50"), D("31.71")),
    ]


def test_churn_customer_base_is_cut_off_at_year_end(spark, shop):
    assert collect_rows(queries.churn_by_quarter(spark, shop)) == [(2024, 1, 1, 5, 20)]


def test_profit_applies_discount_to_cost_and_margin_ignores_discounts(spark, shop):
    assert collect_rows(queries.category_profitability(spark, shop)) == [
        ("Audio", 2, 3, 2560, 970, D("37.93")),
        ("Bedding", 3, 5, 1925, D("577.50"), 30),
        ("Groceries", 2, 2, D("9.05"), D("-2.36"), D("-19.40")),
    ]


def test_top_n_ties_are_broken_by_category_name(spark, tmp_path):
    sales = make_single_line_orders(
        [(1, "2024-01-01", 1, 5), (1, "2024-01-01", 2, 5), (1, "2024-01-01", 3, 9)]
    )
    source = write_tables(
        tmp_path, products=[product(1, "b"), product(2, "a"), product(3, "c")], **sales
    )
    assert [
        row.category
        for row in queries.category_profitability(spark, source, top=2).collect()
    ] == ["c", "a"]


def test_frequency_cohorts_are_sorted_by_ascending_frequency(spark, shop):
    assert collect_rows(queries.frequency_cohorts(spark, shop)) == [
        ("One-Time", 2, 1, 0, D("66.67")),
        ("Regular (5-9)", 1, 5, 415, D("33.33")),
    ]


def test_report_suite_output_matches_individual_reports(spark, shop, awkward, tmp_path):
    queries.sql_report_suite(spark, shop, str(tmp_path))
    manifest = collect_rows(queries.sql_report_suite(spark, awkward, str(tmp_path)))
    assert spark.sql("SELECT count(*) FROM order_items").first()[0] == 1500
    assert_same_rows(
        collect_rows(spark.table("monthly_revenue")),
        read_parquet_rows(tmp_path / "monthly_revenue.parquet"),
    )
    assert len(manifest) == 7
    for name, row_count, _ in manifest:
        written = read_parquet_rows(tmp_path / f"{name}.parquet")
        assert len(written) == row_count
        assert_same_rows(written, collect_rows(getattr(queries, name)(spark, awkward)))


def test_monthly_view_can_be_queried_by_name(spark, shop):
    queries.monthly_revenue(spark, shop)
    assert (
        spark.sql(
            "SELECT sum(total_orders) FROM monthly_revenue WHERE fiscal_year = 2024"
        ).first()[0]
        == 4
    )


def test_export_overwrites_previous_output(spark, shop, awkward, tmp_path):
    queries.report_export(spark, awkward, str(tmp_path))
    second_export_df = queries.report_export(spark, shop, str(tmp_path))
    assert_same_rows(
        collect_rows(second_export_df), collect_rows(queries.report_export(spark, shop))
    )
    header = next(tmp_path.glob("*.csv/part-*")).read_text().splitlines()[0]
    assert header == "month,category,line_count,units,net_revenue"
