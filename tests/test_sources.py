import csv
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_same_rows, collect_rows, read_parquet_rows
from tests.datasets import EDGE_CASE_STRINGS, read_tables
from tillbook import adopt_tables, load_tables
from tillbook.model import LINES, PRODUCTS
from tillbook.operators.ranges import build_range_filter
from tillbook.operators.sales import completed_sales
from tillbook.parallel import run_concurrently
from tillbook.plans.loading.extracts import read_extract
from tillbook.plans.loading.queries import csv_load
from tillbook.plans.quality.profile import column_profile
from tillbook.sources.formats import FORMATS
from tillbook.sources.outputs import Output
from tillbook.sources.scratch import (
    materialize,
    delete_materialized,
    shared_folder,
    replace_materialized,
)

HEADER = "product_id,name,category,unit_price,cost_price\n"
SPECIAL_CHARS = ("", '"', "\\", ",", "\n", "\r", " ", "\x00", "a")
TEXTS = [
    None,
    *EDGE_CASE_STRINGS,
    *sorted({"".join(chars) for chars in product(SPECIAL_CHARS, repeat=4)}),
]


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_edge_case_strings(spark, tmp_path, file_format):
    rows = [(text, number, text) for number, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "first string, number int, last string")
    assert_same_rows(
        collect_rows(Output(spark, str(tmp_path)).write("texts", df, file_format)), rows
    )


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    text = ' 12" pan,\r\nL\\XL '
    df = spark.createDataFrame([(1, text)], "id int, name string").coalesce(1)
    Output(spark, str(tmp_path)).write("row", df, "csv")
    with next(tmp_path.glob("row.csv/part-*")).open(newline="") as file:
        assert list(csv.reader(file)) == [["id", "name"], ["1", text]]


def test_loaded_csv_extracts_match_source_tables(spark, awkward, tmp_path):
    tables = load_tables(spark, awkward).stored()
    Output(spark, str(tmp_path / "extracts")).write_all(tables, "csv")
    assert (
        csv_load(spark, str(tmp_path / "extracts"), str(tmp_path / "tables")).count()
        == 23
    )
    for name in tables:
        assert_same_rows(
            read_parquet_rows(tmp_path / "tables" / f"{name}.parquet"),
            read_tables(awkward)[name],
        )


# These extracts are corrupted on purpose.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            "product_id,category,name,unit_price,cost_price\n1,a,b,1,1\n",
            "header does not conform",
        ),
        (HEADER + "1,a,b,1\n", "MALFORMED_RECORD"),
        (HEADER + "1,a,b,1,1,1\n", "MALFORMED_RECORD"),
        (HEADER + "one,a,b,1,1\n", "MALFORMED_RECORD"),
        (HEADER + "1,a,b,12.345,1\n", "unit_price is not a decimal"),
        (HEADER + '1,a,b,"7,5",1\n', "unit_price is not a decimal"),
        (HEADER + "1,,b,1,1\n", "products.name is required"),
    ],
)
def test_read_extract_fails_on_schema_violation(spark, tmp_path, content, complaint):
    (tmp_path / "products.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_extract(spark, str(tmp_path), PRODUCTS).collect()


def test_adopt_tables_applies_schema_types_and_defaults_and_preserves_nulls(spark):
    tables = adopt_tables(
        sales_orders=spark.sql(
            "SELECT 1 AS order_id, 7 AS customer_id, '2024-01-05' AS order_date"
        ),
        order_items=spark.sql(
            """FROM VALUES (1, 1, 1, 2, 10.05D, 10), (2, 1, 1, 1, 5D, NULL)
            AS lines(item_id, order_id, product_id, quantity, unit_price, discount_pct) SELECT *"""
        ),
    )
    assert tables.lines.schema.simpleString() == LINES.schema.simpleString()
    assert collect_rows(
        completed_sales(tables).select("customer_id", "net", "valued_lines")
    ) == [(7, Decimal("18.09"), 1)]
    with pytest.raises(AnalysisException, match="customer_id"):
        adopt_tables(sales_orders=spark.sql("SELECT 1 AS order_id"))


@pytest.mark.parametrize("output", ["{}", "file:{}/elsewhere/../", "{}/.."])
def test_job_rejects_output_path_containing_source(spark, shop, output):
    with pytest.raises(ValueError, match="must not contain the source"):
        Output.for_job(spark, shop, output.format(shop))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_replaced_materialization_is_deleted_and_other_deletes_are_rejected(
    spark, shop
):
    original_df = materialize(spark.range(3))
    folder = Path(original_df.inputFiles()[0].removeprefix("file:")).parent
    assert (
        replace_materialized(original_df, original_df.filter("id > 0")).count() == 2
        and not folder.exists()
    )
    for df in (original_df, load_tables(spark, shop).orders):
        with pytest.raises(ValueError, match="can be released"):
            delete_materialized(df)


@pytest.mark.parametrize(
    ("keys", "passing"), [([], 0), ([3, 5, None, 21], 4), (range(0, 400, 10), 256)]
)
def test_range_filter_covers_all_keys_and_excludes_largest_gaps(spark, keys, passing):
    df = spark.createDataFrame([(key,) for key in keys], "id long")
    matched_keys = {
        key
        for (key,) in collect_rows(
            spark.range(500).filter(
                build_range_filter(df, "id", (df.id / 10).cast("int"))
            )
        )
    }
    assert matched_keys >= set(keys) - {None} and len(matched_keys) == passing


def test_column_profile_counts_nulls_distinct_values_and_code_points(spark):
    df = spark.sql(
        "FROM VALUES (1, 'é🛒'), (1, ''), (NULL, 'é🛒'), (2, NULL) AS t(n, text) SELECT *"
    )
    assert sorted(collect_rows(column_profile({"t": df}))) == [
        ("t", "n", 4, 1, 2, None),
        ("t", "text", 4, 1, 2, 4),
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
