"""Locale-independent display labels for amounts, counts and changes."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import LAKH, THOUSAND, scale_to_units

RUPEE = "₹"


def count_label(count: Column) -> Column:
    """Format a count as an integer with thousands separators: `5,921`."""
    return F.format_number(F.round(count, 0), 0)


def rupee_label(amount: Column) -> Column:
    """Format an amount in whole rupees: `₹1,243`."""
    return F.concat(F.lit(RUPEE), count_label(amount))


def thousand_label(amount: Column) -> Column:
    """Format an amount in whole thousands of rupees: `₹7360K`."""
    return F.concat(
        F.lit(RUPEE), scale_to_units(amount, THOUSAND, 0).cast("string"), F.lit("K")
    )


def lakh_label(amount: Column, places: int = 1) -> Column:
    """Format an amount in lakhs of rupees: `₹73.6L`."""
    return F.concat(
        F.lit(RUPEE), scale_to_units(amount, LAKH, places).cast("string"), F.lit("L")
    )


def percent_label(rounded_pct: Column) -> Column:
    """Format an already rounded percentage: `9.3%`."""
    return F.concat(rounded_pct.cast("string"), F.lit("%"))


def growth_label(rounded_pct: Column) -> Column:
    """Format a signed percentage change, treating zero as positive: `+9.3%`."""
    return F.concat(
        F.when(rounded_pct < 0, "-").otherwise("+"), percent_label(F.abs(rounded_pct))
    )


def card_label(rounded_pct: Column) -> Column:
    """Format a year-over-year change for a dashboard card: `▲ 9.3% vs LY`."""
    return F.concat(
        F.when(rounded_pct < 0, "▼ ").otherwise("▲ "),
        percent_label(F.abs(rounded_pct)),
        F.lit(" vs LY"),
    )


def capitalized(text: Column) -> Column:
    """Uppercase the first character and, unlike `initcap`, leave the rest unchanged."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.substr(text, F.lit(2)))


def direction(change: Column) -> Column:
    """Label a change as `up`, `down` or `flat`. Nulls are preserved."""
    return F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat")


def with_labels(
    df: DataFrame, formatters: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Add a `<column>_label` column for each entry in `formatters`, such as `{"revenue": lakh_label}`.

    The numeric columns are retained so the result can still be sorted and aggregated. Null values get null labels.
    """
    return df.withColumns(
        {
            f"{column}_label": formatter(F.col(column))
            for column, formatter in formatters.items()
        }
    )
