from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tillbook.functions import bands, labels, parsing
from tillbook.functions.periods import Period
from tillbook.model import CUSTOMERS, LINES, ORDERS

FIELDS = {
    field.name: field for table in (CUSTOMERS, ORDERS, LINES) for field in table.fields
}


def apply_column_function(spark, function, values, data_type: str) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in collect_rows(df.select(function(F.col("value"))))]


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    ("column", "fitting", "malformed"),
    [
        (
            "quantity",
            {"007": 7, "-2147483648": -(2**31), "": None},
            ["2147483648", "+1", "1.0", " 1", "1\n", "२", "-"],
        ),
        (
            "discount_pct",
            {"5": 5, "-999.9": Decimal("-999.9"), "": 0},
            ["1000", "1.234", ".5", "5.", "1e1", "7,5"],
        ),
        ("is_active", {"1": True, "false": False, "": True}, ["TRUE", "yes", "t", " "]),
        (
            "churn_dt",
            {"2024-02-29": date(2024, 2, 29), "": None},
            ["2023-02-29", "2024-2-9", "0999-01-01", "2024-02-09 "],
        ),
        ("status", {"🛒" * 20: "🛒" * 20, " ": " ", "": "completed"}, ["x" * 21]),
    ],
)
def test_feed_fields_are_parsed_strictly(spark, column, fitting, malformed):
    field = FIELDS[column]
    raw_df = spark.createDataFrame(
        [(text,) for text in [*fitting, None, *malformed]], f"{column} string"
    )
    parsed_df = raw_df.select(
        parsing.parse_field_with_default(field).alias("value"),
        parsing.is_malformed(field).alias("malformed"),
    )
    assert collect_rows(parsed_df) == [
        (value, False) for value in [*fitting.values(), None]
    ] + [(None, True)] * len(malformed)


def test_period_bounds_are_inclusive():
    assert Period.year(2024, with_prior=True) == Period(
        date(2023, 1, 1), date(2024, 12, 31)
    )
    assert Period.fiscal_year(2024) == Period(date(2023, 4, 1), date(2024, 3, 31))
    assert Period.fiscal_quarter(2024, 4) == Period(date(2024, 1, 1), date(2024, 3, 31))
    assert Period.months(2024, 2, 1).last == date(2024, 2, 29)


def test_band_boundaries(spark):
    assert apply_column_function(
        spark, bands.frequency_band, [0, 1, 4, 5, 9, 10], "int"
    ) == [
        "None",
        "One-Time",
        "Occasional (2-4)",
        "Regular (5-9)",
        "Regular (5-9)",
        "Loyal (10+)",
    ]
    assert apply_column_function(
        spark, bands.churn_band, [11.9, 12.0, 18.0, None], "double"
    ) == ["low", "medium", "high", None]


def test_only_the_first_character_is_capitalized(spark):
    assert apply_column_function(
        spark, labels.capitalized, ["north east", "wEST", "", "élan"], "string"
    ) == [
        "North east",
        "WEST",
        "",
        "Élan",
    ]


def test_with_labels_appends_formatted_columns(spark):
    rows = [(Decimal("4820000"), 3847, Decimal("-12.4")), (None, 0, Decimal("0.0"))]
    report_df = spark.createDataFrame(
        rows, "revenue decimal(18,2), orders long, growth decimal(5,1)"
    )
    formatters = {
        "revenue": labels.lakh_label,
        "orders": labels.count_label,
        "growth": labels.card_label,
    }
    labelled_df = labels.with_labels(report_df, formatters)
    assert labelled_df.columns == [
        *report_df.columns,
        "revenue_label",
        "orders_label",
        "growth_label",
    ]
    assert collect_rows(labelled_df) == [
        (*rows[0], "₹48.2L", "3,847", "▼ 12.4% vs LY"),
        (*rows[1], None, "0", "▲ 0.0% vs LY"),
    ]
