"""List price history. Windows use balanced range partitions to handle skew from best-selling products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import MONEY_DECIMAL_TYPE
from tillbook.model import LINES, PRODUCTS
from tillbook.operators.frames import union_by_name
from tillbook.operators.records import (
    get_latest_versions,
    deduplicate_records,
    parse_row_versions,
    parse_valid_records,
)
from tillbook.operators.running import (
    last_before,
    next_after,
    sum_before,
    with_range_window_measures,
)
from tillbook.sources.tables import Tables

TRACKED_COLUMNS = ("category", "unit_price", "cost_price")


def product_price_history(tables: Tables) -> DataFrame:
    """Build the SCD Type 2 history of each product's category, list price and cost.

    The stored row is the first version and has a null `valid_from`. Versions that change no tracked column are dropped.
    """
    updates = parse_row_versions(tables[PRODUCTS.feed], PRODUCTS).drop("name")
    versions = union_by_name(
        [tables.products, get_latest_versions(updates, "product_id", "sent_at")]
    )
    versions = versions.select(
        "product_id",
        F.col("sent_at").alias("valid_from"),
        F.struct(*TRACKED_COLUMNS).alias("terms"),
    )
    window_keys = (["product_id"], ["valid_from"])

    with_previous = with_range_window_measures(
        versions, *window_keys, previous=last_before(F.struct("valid_from", "terms"))
    )
    changes = with_previous.filter(
        ~F.col("terms").eqNullSafe(F.col("previous.terms"))
    ).drop("previous")
    intervals = with_range_window_measures(
        changes,
        *window_keys,
        earlier=sum_before(F.lit(1)),
        valid_to=next_after(F.col("valid_from"))
    )
    return intervals.select(
        "product_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "terms.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def list_price_check(tables: Tables) -> DataFrame:
    """Compare each valid incoming line's price with the list price in effect when it was sent.

    This as-of join unions prices and lines, then forward-fills the latest price per product, so the cost
    scales with lines + versions rather than lines * versions.
    """
    price_updates = parse_row_versions(tables[PRODUCTS.feed], PRODUCTS)
    prices = union_by_name([price_updates, tables.products]).select(
        "product_id",
        "sent_at",
        "record_id",
        F.struct("sent_at", "record_id", "unit_price").alias("price"),
    )
    valid_lines = parse_valid_records(tables[LINES.feed], LINES)
    lines = deduplicate_records(
        valid_lines.select("product_id", "sent_at", "record_id", "unit_price")
    )
    is_line = F.col("price").isNull()
    events = with_range_window_measures(
        union_by_name([prices, lines]),
        ["product_id"],
        ["sent_at", is_line, "record_id"],
        in_force=last_before(F.col("price")),
    )
    return events.filter(is_line).select(
        "record_id",
        "product_id",
        "unit_price",
        F.col("in_force.unit_price").alias("list_price"),
        F.col("in_force.record_id").alias("price_record_id"),
        (F.col("unit_price") - F.col("in_force.unit_price"))
        .cast(MONEY_DECIMAL_TYPE)
        .alias("price_gap"),
    )
