import json

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, collect_rows
from tillbook.plans.dashboard import page, panels, queries
from tillbook.plans.dashboard.filters import Slice
from tillbook.plans.dashboard.refresh import read_panel
from tillbook.sources.outputs import Output
from tillbook.sources.releases import current_release
from tillbook.sql_text import load_query_sql

PANELS = (
    queries.kpi_cards,
    queries.fiscal_revenue_trend,
    queries.segment_share,
    queries.region_revenue,
    queries.fiscal_churn_trend,
    queries.category_revenue,
    queries.segment_drilldown,
)


@pytest.fixture(scope="module")
def published(spark, awkward, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("dashboard"))
    queries.dashboard_refresh(spark, awkward, output_dir)
    return output_dir


@pytest.mark.parametrize("panel", PANELS)
def test_refresh_publishes_every_panel(spark, awkward, published, panel):
    panel_df = spark.read.parquet(
        current_release(Output(spark, published)).path(panel.__name__)
    )
    assert_matches_sql(panel_df, load_query_sql(panel), awkward)


@pytest.mark.parametrize(
    "choice", [Slice(), Slice("north"), Slice("west", "standard"), Slice(quarter="q4")]
)
def test_cube_aggregates_match_underlying_line_items(spark, awkward, published, choice):
    line_items = queries.slice_sales(spark, awkward, **vars(choice)).collect()
    (cube_row,) = read_panel(spark, published, "dashboard_cube", choice).collect()
    assert cube_row.revenue == sum(item.net_revenue or 0 for item in line_items)
    assert cube_row.order_count == len({item.order_id for item in line_items})


@pytest.mark.parametrize(
    "unknown", [{"region": "NORTH"}, {"segment": "gold"}, {"quarter": "q5"}]
)
def test_unknown_filter_value_returns_no_rows(spark, shop, unknown):
    assert queries.slice_sales(spark, shop, **unknown).isEmpty()


def test_failed_refresh_preserves_previous_release(spark, shop, tmp_path, monkeypatch):
    def read_published_order_count() -> int:
        return read_panel(spark, str(tmp_path), "dashboard_cube").first().order_count

    with pytest.raises(FileNotFoundError):
        read_published_order_count()
    queries.dashboard_refresh(spark, shop, str(tmp_path), fy=2024)
    assert read_published_order_count() == 5

    with monkeypatch.context() as patch, pytest.raises(Exception, match="out of disk"):
        patch.setattr(
            panels,
            "segment_share",
            lambda sales_df: sales_df.select(F.raise_error("out of disk").cast("int")),
        )
        queries.dashboard_refresh(spark, shop, str(tmp_path), fy=2023)
    assert read_published_order_count() == 5

    queries.dashboard_refresh(spark, shop, str(tmp_path), fy=2023)
    assert read_published_order_count() == 1


def test_payload_contains_json_objects_keyed_by_label(spark, shop, tmp_path):
    assert len(collect_rows(queries.dashboard_payload(spark, shop, str(tmp_path)))) == 5
    lines = [
        line
        for part_file in tmp_path.glob("*.json/part-*")
        for line in part_file.read_text().splitlines()
    ]
    records = {record["region_filter"]: record for record in map(json.loads, lines)}
    assert records["all"]["segments"] == {"premium": 74, "standard": 26, "basic": 0}
    assert list(records["all"]["regions"]) == ["north", "south", "east", "west"]
    assert list(records["all"]["categories"]) == ["Bedding", "Audio", "Groceries"]
    assert records["north"]["churn_pct"] == [0, 0, 0, 50]
    assert records["east"]["categories"] == {}


def test_page_is_published_atomically_with_datasets_and_formats_every_delta_type(
    spark, shop, tmp_path, monkeypatch
):
    labels = {
        row[:-1]: row[-1]
        for row in collect_rows(
            queries.dashboard_page_release(spark, shop, str(tmp_path))
        )
    }
    assert (
        labels.items()
        >= {
            ("all", "all", "all", "cards", "revenue", "value"): "₹0.1L",
            ("all", "all", "all", "cards", "aov", "value"): "₹1,079",
            ("all", "all", "all", "cards", "orders", "delta"): "▲ 400.0% vs LY",
            ("all", "all", "all", "cards", "churn", "value"): "50.0%",
            (
                "north",
                "all",
                "all",
                "cards",
                "active_customers",
                "delta",
            ): "▼ 50.0% vs LY",
            ("south", "all", "all", "cards", "churn", "delta"): "▲ 0.0% vs LY",
            ("south", "all", "all", "cards", "revenue", "delta"): None,
            ("all", "all", "all", "segments", "premium", "name"): "Premium",
            ("all", "all", "all", "segments", "premium", "revenue"): "₹0.04L",
            ("all", "all", "all", "segments", "standard", "churn"): "100%",
            ("all", "all", "all", "segments", "basic", "aov"): None,
        }.items()
    )

    release = current_release(Output(spark, str(tmp_path)))
    page_df = spark.read.json(release.path("dashboard_page", "json"))
    record = Slice("north", quarter="q4").of(page_df).first()
    assert page_df.count() == 100 and [len(chart) for chart in record.charts] == [
        3,
        4,
        12,
        1,
        2,
    ]
    assert [card.kpi for card in record.cards] == [
        "revenue",
        "orders",
        "aov",
        "churn",
        "active_customers",
    ]
    assert read_panel(spark, str(tmp_path), "dashboard_cube").first().order_count == 5

    monkeypatch.setattr(
        page,
        "page_records",
        lambda cards_df, datasets: cards_df.select(F.raise_error("full").cast("int")),
    )
    with pytest.raises(Exception, match="full"):
        queries.dashboard_page_release(spark, shop, str(tmp_path), fy=2023)
    assert current_release(Output(spark, str(tmp_path))) == release
