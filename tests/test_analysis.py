"""Test data cleaning and downstream KPIs against hand-calculated values for `make_small_dataset`."""

from decimal import Decimal as D

import pytest

from tests.comparison import assert_same_rows, collect_rows, read_parquet_rows
from tests.datasets import make_small_dataset, customer, read_tables, write_tables
from tillbook.plans.quality import queries as quality
from tillbook.plans.revenue.queries import revenue_reconciliation


def test_cleaning_quarantines_removed_rows(spark, shop, tmp_path):
    audit_df = quality.cleaning_audit(spark, shop, str(tmp_path))
    assert ("order_items", 11, 1, 1, 10, 1) in collect_rows(audit_df)
    for table, expected in (
        ("sales_orders", (4, "duplicate_order")),
        ("order_items", (7, "invalid_price")),
    ):
        assert [
            (row[0], row[-1])
            for row in read_parquet_rows(tmp_path / "quarantine" / f"{table}.parquet")
        ] == [expected]
    net_revenue_by_item = {
        row[0]: row[-1] for row in read_parquet_rows(tmp_path / "order_items.parquet")
    }
    assert (net_revenue_by_item[4], net_revenue_by_item[9]) == (D("9.04"), None)


def test_cleaning_is_idempotent(spark, awkward, tmp_path):
    cleaned_counts = {
        row.table_name: row.rows_out
        for row in quality.cleaning_audit(spark, awkward, str(tmp_path)).collect()
    }
    second_audit = quality.cleaning_audit(spark, str(tmp_path)).collect()
    assert {
        row.table_name: (row.rows_in, row.rows_removed) for row in second_audit
    } == {name: (n, 0) for name, n in cleaned_counts.items()}


def test_price_validation_splits_order_items_without_losing_rows(spark, shop, tmp_path):
    quality.validate_prices(spark, shop, str(tmp_path))
    valid = read_parquet_rows(tmp_path / "valid.parquet")
    rejected = read_parquet_rows(tmp_path / "rejected.parquet")
    assert [row[0] for row in rejected] == [7]
    assert_same_rows(valid + rejected, read_tables(shop)["order_items"])


def test_reports_constraint_violations_in_stored_tables(spark, tmp_path):
    source = write_tables(
        tmp_path,
        customers=[
            customer(1),
            customer(1),
            customer(1, region=None),
            customer(2, segment="x" * 21, region=""),
        ],
        sales_orders=[(None, 1, "2024-01-01", None), (None, 1, None, "x" * 20)],
    )
    check_results = collect_rows(quality.check_stored_tables(spark, source))
    assert len(check_results) == 31
    assert sorted(result for result in check_results if result[-1]) == [
        ("customers", "customer_id", "unique", 2),
        ("customers", "email", "unique", 2),
        ("customers", "region", "not_null", 1),
        ("customers", "segment", "length", 1),
        ("sales_orders", "order_date", "not_null", 1),
        ("sales_orders", "order_id", "not_null", 2),
    ]


@pytest.mark.parametrize("flaw", [customer(1), customer(9, region=None)])
def test_invalid_source_raises_before_writing_output(spark, tmp_path, flaw):
    with pytest.raises(ValueError, match="customers has"):
        source = write_tables(tmp_path / "in", customers=[customer(1), flaw])
        quality.stored_tables_admission(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rejection_cascades_to_child_rows_and_remaining_rows_are_valid(spark, tmp_path):
    tables = make_small_dataset()
    output_dir = tmp_path / "out"
    tables["customers"] += [(0, *customer(3)[1:]), (-1, "x" * 101, *customer(1)[2:])]
    tables["sales_orders"].append((10, 99, "2024-01-01", None))
    tables["order_items"].append((12, 6, 99, 1, 1, 0))
    rejected_df = quality.stored_tables_admission(
        spark, write_tables(tmp_path / "in", **tables), str(output_dir)
    )
    assert sorted(collect_rows(rejected_df)) == [
        ("customers", -1, "too_long"),
        ("customers", 3, "duplicate_email"),
        *[("order_items", item_id, "parent_rejected") for item_id in (8, 9, 10)],
        ("order_items", 12, "orphan"),
        *[("sales_orders", order_id, "parent_rejected") for order_id in (6, 7)],
        ("sales_orders", 10, "orphan"),
    ]
    for name in tables:
        quarantined_rows = [
            row[:-1]
            for row in read_parquet_rows(output_dir / "quarantine" / f"{name}.parquet")
        ]
        assert_same_rows(
            read_parquet_rows(output_dir / f"{name}.parquet") + quarantined_rows,
            read_tables(tmp_path / "in")[name],
        )
    assert quality.stored_tables_admission(spark, str(output_dir)).isEmpty()


def test_distinguishes_duplicate_orders_from_separate_purchases(spark, tmp_path):
    item_a = (1, 1, 10, 0)
    item_b = (2, 1, 5, 0)
    null_discount_item = (1, 1, 10, None)
    baskets = {
        1: [item_a],
        2: [item_a, item_b],
        3: [item_b, item_a],
        4: [item_a, item_a, item_b],
        5: [],
        6: [null_discount_item],
        7: [null_discount_item],
        8: [],
    }
    order_items = [
        (10 * order_id + index, order_id, *item)
        for order_id, basket in baskets.items()
        for index, item in enumerate(basket)
    ]
    source = write_tables(
        tmp_path,
        sales_orders=[(order_id, 1, "2024-01-01", None) for order_id in baskets],
        order_items=order_items,
    )
    assert sorted(
        collect_rows(
            quality.reentered_orders(spark, source).drop("customer_id", "order_date")
        )
    ) == [
        (2, 1, "separate", None, 2, 15),
        (3, 1, "reentered", 2, 2, 15),
        (4, 1, "separate", None, 3, 25),
        (5, 1, "empty", None, 0, 0),
        (6, 1, "separate", None, 1, 0),
        (7, 1, "reentered", 6, 1, 0),
        (8, 1, "empty", None, 0, 0),
    ]
