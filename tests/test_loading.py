import shutil
from pathlib import Path

import pytest

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_query,
    collect_rows,
    find_table_scans,
    read_parquet_rows,
)
from tests.datasets import make_small_dataset, read_tables, write_file, write_tables
from tillbook import load_tables
from tillbook.functions.periods import Period
from tillbook.model import LINES, TABLES
from tillbook.operators.sales import completed_sales
from tillbook.plans.loading import queries, warehouse
from tillbook.plans.reports import queries as reports
from tillbook.sources.layout import Layout
from tillbook.sources.outputs import Output
from tillbook.sql_text import expand_subqueries, load_query_sql
from tillbook.streaming.queries import stream_sales_kpis

SENT_AT = "2025-02-01 10:00"
RECORD_NAMES_BY_TABLE = dict(
    zip(
        TABLES, ("customer_records", "product_records", "order_records", "line_records")
    )
)


def simulate_row_by_row_load(source: str) -> dict[tuple[str, int], tuple[str, tuple]]:
    """Return each record's load outcome and typed row using a naive row-by-row reference implementation."""
    existing_rows, outcomes = read_tables(source), {}
    primary_keys = {
        table: {row[0] for row in existing_rows[table.name]} for table in TABLES
    }
    for table in TABLES:
        unique_indices = [
            index for index, field in enumerate(table.fields) if field.unique
        ]
        seen_keys = {
            (index, row[index])
            for row in existing_rows[table.name]
            for index in unique_indices
        }
        records_sql = expand_subqueries(
            f"SELECT record_id, defect, {', '.join(table.columns)} FROM ${RECORD_NAMES_BY_TABLE[table]} ORDER BY 1"
        )
        for record_id, outcome, *row in run_query(source, records_sql):
            if not outcome and any(
                f.references and value not in primary_keys[f.references]
                for f, value in zip(table.fields, row)
            ):
                outcome = "orphan"
            if not outcome:
                row_keys = {
                    (index, row[index])
                    for index in unique_indices
                    if row[index] is not None
                }
                outcome = "duplicate" if row_keys & seen_keys else "inserted"
                seen_keys |= row_keys
            if outcome == "inserted":
                primary_keys[table].add(row[0])
            outcomes[table.name, record_id] = outcome, tuple(row)
    return outcomes


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_bulk_load_matches_row_by_row_inserts(spark, request, dataset, tmp_path):
    source = request.getfixturevalue(dataset)
    expected = simulate_row_by_row_load(source)
    existing_rows = read_tables(source)
    load_log = collect_rows(queries.database_load(spark, source, str(tmp_path)))
    assert sorted(entry[:3] for entry in load_log) == sorted(
        (*key, outcome) for key, (outcome, _) in expected.items()
    )
    assert all(
        (row_id is not None) == (outcome == "inserted")
        for _, _, outcome, row_id in load_log
    )

    for table in TABLES:
        inserted = [
            (row_id, expected[name, key][1])
            for name, key, _, row_id in load_log
            if name == table.name and row_id is not None
        ]
        assert all(row[0] in (None, row_id) for row_id, row in inserted)
        tables_with_key = [
            name
            for other in TABLES
            if table.key in other.columns
            for name in (other.name, other.feed)
        ]
        used_ids = {
            key
            for name in tables_with_key
            for (key,) in run_query(source, f"SELECT {table.key} FROM {name}")
        }
        generated_ids = [row_id for row_id, row in inserted if row[0] is None]
        assert len(set(generated_ids) - used_ids) == len(generated_ids)

        written = read_parquet_rows(tmp_path / f"{table.name}.parquet")
        assert_same_rows(
            written,
            existing_rows[table.name]
            + [(row_id, *row[1:]) for row_id, row in inserted],
        )
        quarantined = read_parquet_rows(
            tmp_path / "quarantine" / f"{table.feed}.parquet"
        )
        rejected = [
            (key, outcome)
            for name, key, outcome, row_id in load_log
            if name == table.name and row_id is None
        ]
        assert sorted((row[0], row[-1]) for row in quarantined) == sorted(rejected)


def contents(directory: Path) -> dict[Path, list[tuple]]:
    return {
        path: sorted(read_parquet_rows(path), key=repr)
        for path in directory.rglob("*.parquet")
        if path.is_dir()
    }


def test_incremental_refresh_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, written_plans
):
    feed = [
        (1, SENT_AT, 6, 3, "2024-06-30", ""),
        (2, SENT_AT, 1, 1, "2023-01-10", "completed"),
    ]
    source = write_tables(tmp_path / "in", **make_small_dataset(), incoming_orders=feed)
    output = tmp_path / "out"
    with pytest.raises(FileNotFoundError, match="no monthly view"):
        queries.monthly_view_update(spark, source, str(output))
    original_rows = collect_rows(queries.monthly_view_store(spark, source, str(output)))
    files_before = set(output.rglob("part-*"))
    written_plans.clear()

    view_df = queries.monthly_view_update(spark, source, str(output))
    changed_files = files_before ^ set(output.rglob("part-*"))
    assert {path.parent.name for path in changed_files} == {
        "month=2024-03",
        "month=2024-06",
    }
    assert sorted(row.month for row in view_df.collect()) == [
        "2023-01",
        "2023-04",
        "2024-01",
        "2024-02",
        "2024-06",
    ]
    [scan] = find_table_scans("order_items", *written_plans)
    assert "GreaterThanOrEqual(order_id,6), LessThanOrEqual(order_id,6)" in scan

    june_sql = "SELECT net_revenue FROM monthly_revenue WHERE month = '2024-06'"
    assert collect_rows(
        reports.run_view_sql(spark.newSession(), str(output), june_sql)
    ) == [(850,)]
    assert collect_rows(
        reports.run_sql(spark, source, june_sql, view_in=str(output))
    ) == [(850,)]

    reversal_record = (3, "2025-02-02 10:00", 6, 3, "2024-03-31", "")
    write_file(
        tmp_path / "in" / "incoming_orders.parquet",
        "incoming_orders",
        [*feed, reversal_record],
    )
    assert_same_rows(
        collect_rows(queries.monthly_view_update(spark, source, str(output))),
        original_rows,
    )


@pytest.fixture(scope="module")
def laid_out(spark, awkward, tmp_path_factory) -> Output:
    output = Output(spark, str(tmp_path_factory.mktemp("layout")))
    warehouse.write_layout(
        load_tables(spark, awkward), output, database="laid_out", buckets=2
    )
    return output


def test_layout_preserves_all_values(spark, awkward, laid_out):
    for table in TABLES:
        table_df = spark.sql(
            f"SELECT {', '.join(table.columns)} FROM laid_out.{table.name}"
        )
        assert_same_rows(collect_rows(table_df), read_tables(awkward)[table.name])


def test_layout_shuffles_order_lines_once(spark, shop, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        warehouse._build_writers(load_tables(spark, shop), buckets=2)["order_items"]._df
    )
    post_join_plan, pre_join_plan = plan.split("Join")
    assert (
        "Exchange" not in post_join_plan
        and pre_join_plan.count("Exchange hashpartitioning") == 2
    )


def test_layout_partitions_lines_with_null_unmatched_undated_or_duplicate_orders(
    spark, tmp_path
):
    order_dates = [
        (1, "2024-01-05"),
        (1, "2024-02-05"),
        (2, None),
        (None, "2024-03-05"),
    ]
    orders = [(order_id, 1, order_date, None) for order_id, order_date in order_dates]
    lines = [
        (item_id, order_id, 1, 1, 10, 0)
        for item_id, order_id in ((1, 1), (2, 2), (3, 3), (4, None), (4, None))
    ]
    source = write_tables(tmp_path / "in", sales_orders=orders, order_items=lines)
    warehouse.write_layout(
        load_tables(spark, source),
        Output(spark, str(tmp_path / "out")),
        database="odd",
        buckets=3,
    )
    written_df = spark.read.parquet(str(tmp_path / "out" / "order_items.parquet"))
    assert written_df.columns == [*LINES.columns, "order_month"]
    expected = [
        (1, "2024-01"),
        (1, "2024-02"),
        (2, "none"),
        (3, "none"),
        (4, "none"),
        (4, "none"),
    ]
    assert_same_rows(
        collect_rows(written_df.select("item_id", "order_month")), expected
    )


def test_reports_can_read_the_layout_as_a_source(spark, awkward, laid_out):
    assert collect_rows(
        reports.region_performance(spark, laid_out.location)
    ) == collect_rows(reports.region_performance(spark, awkward))


def test_streams_can_read_the_layout_as_a_source(spark, awkward, laid_out):
    assert_matches_sql(
        stream_sales_kpis(spark, laid_out.location),
        load_query_sql(stream_sales_kpis),
        awkward,
    )


def test_unregistered_layout_supports_partition_pruning_and_shuffle_free_joins(
    spark, awkward, laid_out, configure, tmp_path
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    copied_path = str(shutil.copytree(laid_out.location, tmp_path / "moved store"))
    Layout(buckets=2).publish(spark, copied_path)
    sales_df = completed_sales(load_tables(spark, copied_path), Period.year(2024))
    plan = get_physical_plan(sales_df)
    assert "Join" in plan and "Exchange" not in plan
    assert {Path(file).parent.name[:-3] for file in sales_df.inputFiles()} == {
        "order_month=2024"
    }
    assert_matches_sql(
        reports.league_tables(spark, copied_path),
        load_query_sql(queries.warehouse_reports),
        awkward,
    )
    assert spark.table("order_items").count() == len(
        read_tables(awkward)["order_items"]
    )


def test_partially_written_layout_is_rejected(spark, tmp_path):
    Layout.withdraw(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="partly written"):
        load_tables(spark, str(tmp_path))
