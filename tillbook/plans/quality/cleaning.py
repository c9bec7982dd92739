"""Write the cleaned dataset and reconcile its row counts against the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.model import LINES, ORDERS
from tillbook.operators.cleaning import dedup_orders, validate_prices
from tillbook.operators.enrich import with_net_revenue
from tillbook.operators.frames import union_by_name
from tillbook.plans.quality.profile import null_cells
from tillbook.sources.outputs import Output
from tillbook.sources.tables import Tables

DUPLICATE_ORDER = "duplicate_order"
INVALID_PRICE = "invalid_price"


def removal_counts(tables: Tables) -> DataFrame:
    """Count the rows removed by each cleaning rule."""
    duplicate_count = total("duplicates_removed").alias("rows_removed")
    _, rejected_lines = validate_prices(tables.lines)
    return union_by_name(
        [
            dedup_orders(tables.orders).agg(
                F.lit(DUPLICATE_ORDER).alias("rule"), duplicate_count
            ),
            rejected_lines.agg(
                F.lit(INVALID_PRICE).alias("rule"), F.count("*").alias("rows_removed")
            ),
        ]
    )


def write_price_validation_results(lines: DataFrame, output: Output) -> DataFrame:
    """Write `valid` and `rejected` lines separately and return all written rows with a `verdict` column."""
    written = output.write_all(dict(zip(("valid", "rejected"), validate_prices(lines))))
    return union_by_name(
        df.withColumn("verdict", F.lit(status)) for status, df in written.items()
    )


def _audit_row_counts(
    inputs: dict[str, DataFrame],
    outputs: dict[str, DataFrame],
    removed: dict[str, DataFrame],
) -> DataFrame:
    """Count input, output and removed rows independently, so any lost row shows up as a mismatch."""

    def aggregate_metrics(name: str, df: DataFrame, **metrics) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            *[value.alias(key) for key, value in metrics.items()]
        )

    count = F.count("*")
    orphan_counts = (
        outputs[LINES.name]
        .groupBy("order_id")
        .count()
        .join(outputs[ORDERS.name], "order_id", "left_anti")
    )
    metric_dfs = [
        *[
            aggregate_metrics(
                name, df, rows_in=count, null_cells=null_cells(df.columns)
            )
            for name, df in inputs.items()
        ],
        *[
            aggregate_metrics(name, df, rows_removed=count)
            for name, df in removed.items()
        ],
        *[aggregate_metrics(name, df, rows_out=count) for name, df in outputs.items()],
        aggregate_metrics(LINES.name, orphan_counts, rows_stranded=total("count")),
    ]
    metrics = ("rows_in", "null_cells", "rows_removed", "rows_out", "rows_stranded")
    return (
        union_by_name(metric_dfs)
        .groupBy("table_name")
        .agg(*[total(metric).alias(metric) for metric in metrics])
    )


def write_cleaned_tables(tables: Tables, output: Output) -> DataFrame:
    """Write the four cleaned tables, the removed rows with their `rule` under `quarantine/`, and the audit.

    Orphaned lines, whose order was removed or never existed, are still written and are audited as `rows_stranded`.
    """
    inputs = tables.stored()
    valid_lines, rejected_lines = validate_prices(inputs[LINES.name])
    cleaned = {
        ORDERS.name: dedup_orders(inputs[ORDERS.name]).select(ORDERS.columns),
        LINES.name: with_net_revenue(valid_lines, round_lines=True),
    }
    written = output.write_all(inputs | cleaned)
    duplicates = inputs[ORDERS.name].join(written[ORDERS.name], "order_id", "left_anti")
    removed = output.quarantine.write_all(
        {
            ORDERS.name: duplicates.withColumn("rule", F.lit(DUPLICATE_ORDER)),
            LINES.name: rejected_lines.withColumn("rule", F.lit(INVALID_PRICE)),
        }
    )
    return output.write("audit", _audit_row_counts(inputs, written, removed))
