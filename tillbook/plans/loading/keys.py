"""Generate surrogate keys without a central sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.model import LINES, ORDERS, TABLES, Table
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import join_dimension
from tillbook.operators.running import assign_ids
from tillbook.sources.tables import Tables

# The 63-bit id space is divided into blocks of 2**44 ids, each far larger than a single load needs.
_ID_BLOCK_BITS = 44
_ID_BLOCK_COUNT = 2 ** (63 - _ID_BLOCK_BITS)


def get_used_ids(tables: Tables, table: Table) -> DataFrame:
    """Return every `id` of `table` used as a primary or foreign key in existing or incoming rows, with duplicates."""
    key_columns = [(table, table.key)]
    key_columns += [
        (child, field.name)
        for child in TABLES
        for field in child.foreign_keys
        if field.references is table
    ]
    return union_by_name(
        tables[name].select(F.col(column).alias("id"))
        for source_table, column in key_columns
        for name in (source_table.name, source_table.feed)
    )


def find_free_id_range_start(used_ids: DataFrame) -> int:
    """Return the start of a large unused id range: max id + 1, or a free block if the max is near the 64-bit limit."""
    max_id = max(used_ids.agg(F.max("id")).first()[0] or 0, 0)
    if max_id >> _ID_BLOCK_BITS < _ID_BLOCK_COUNT - 1:
        return max_id + 1
    used_blocks = used_ids.select(
        F.shiftright("id", _ID_BLOCK_BITS).alias("id")
    ).distinct()
    free_block = (
        used_ids.sparkSession.range(1, _ID_BLOCK_COUNT)
        .join(used_blocks, "id", "left_anti")
        .agg(F.min("id"))
        .first()[0]
    )
    if free_block is None:
        raise OverflowError("the ids in use leave no long run of free ones")
    return free_block << _ID_BLOCK_BITS


def renumber_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Map orders (by date) and lines (by order) to consecutive keys starting at 1. Orphaned lines sort last."""
    orders = assign_ids(
        orders.select("order_id", "order_date"),
        "new_order_id",
        ["order_date", "order_id"],
    )
    lines = join_dimension(
        lines.select("item_id", "order_id"),
        orders.select("order_id", "new_order_id"),
        "order_id",
        "left",
    )
    lines = assign_ids(
        lines.drop("order_id"), "new_id", [F.asc_nulls_last("new_order_id"), "item_id"]
    )
    mappings = {
        ORDERS.name: orders.select(
            F.col("order_id").alias("old_id"), F.col("new_order_id").alias("new_id")
        ),
        LINES.name: lines.select(
            F.col("item_id").alias("old_id"), "new_id", "new_order_id"
        ),
    }
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in mappings.items()
    )
