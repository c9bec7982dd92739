from collections import defaultdict
from fractions import Fraction
from itertools import product as every

import pytest

from tests.comparison import run_query, collect_rows
from tests.datasets import customer, product, make_single_line_orders, write_tables
from tillbook.model import REGIONS, SEGMENTS
from tillbook.plans.revenue.queries import revenue_change_drivers
from tillbook.sql_text import expand_subqueries

CELLS_SQL = """
    SELECT region, segment, category, product_id,
        coalesce(sum(net) FILTER (year(order_date) = 2023), 0), coalesce(sum(net) FILTER (year(order_date) = 2024), 0)
    FROM $customer_lines JOIN products USING (product_id) GROUP BY ALL"""


def get_containing_slices(region, segment, category, product_id) -> list[tuple]:
    product_levels = ((None, None), (category, None), (category, product_id))
    return [
        (r, s, *level)
        for r, s, level in every((None, region), (None, segment), product_levels)
    ]


def compute_slice_gains(cells: list[tuple]) -> dict[tuple, Fraction]:
    """Return the absolute deviation of each slice's revenue change from its volume-weighted share of the total change."""
    totals = defaultdict(lambda: [Fraction(0), Fraction(0)])
    for *dimensions, prior, current in cells:
        for slice_key in get_containing_slices(*dimensions):
            totals[slice_key][0] += Fraction(current - prior)
            totals[slice_key][1] += Fraction(abs(current) + abs(prior))
    total_change, total_volume = totals[None, None, None, None]
    return {
        slice_key: abs(change - total_change * volume / total_volume)
        for slice_key, (change, volume) in totals.items()
    }


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_each_step_selects_slice_with_highest_gain(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    cells = run_query(source, expand_subqueries(CELLS_SQL))
    steps = collect_rows(revenue_change_drivers(spark, source))
    assert [row[0] for row in steps] == [1, 2, 3, 4, 5, 6]
    for row in steps:
        selected_slice = row[1:5]
        if row is not steps[-1]:
            gains = compute_slice_gains(cells)
            assert gains[selected_slice] == max(gains.values())
        covered_cells = [
            cell for cell in cells if selected_slice in get_containing_slices(*cell[:4])
        ]
        assert row[5:7] == (
            sum(cell[4] for cell in covered_cells),
            sum(cell[5] for cell in covered_cells),
        )
        cells = [cell for cell in cells if cell not in covered_cells]
    assert not cells


def test_reports_only_injected_revenue_changes(spark, tmp_path):
    customers = [
        customer(key, region, segment)
        for key, (region, segment) in enumerate(every(REGIONS, SEGMENTS))
    ]
    products = [product(key, "Audio" if key < 4 else "Garden") for key in range(8)]
    sales = []
    for (customer_id, _, _, region, *_), (product_id, _, category, *_) in every(
        customers, products
    ):
        current_revenue = (
            1000
            if product_id == 7
            else 20 if (region, category) == ("south", "Audio") else 110
        )
        sales += [
            (customer_id, "2023-06-01", product_id, 100),
            (customer_id, "2024-06-01", product_id, current_revenue),
        ]
    source = write_tables(
        tmp_path,
        customers=customers,
        products=products,
        **make_single_line_orders(sales)
    )
    drivers_df = revenue_change_drivers(spark, source).select(
        "region", "segment", "category", "product_id", "growth_pct"
    )
    assert collect_rows(drivers_df) == [
        (None, None, "Garden", 7, 900),
        ("south", None, "Audio", None, -80),
        (None, None, None, None, 10),
    ]


def test_empty_input_returns_no_drivers(spark, empty):
    assert revenue_change_drivers(spark, empty).isEmpty()
