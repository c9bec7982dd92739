import math
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tillbook.functions import labels, money


def two_place_decimals(precision: int) -> st.SearchStrategy[Decimal]:
    return st.integers(1 - 10**precision, 10**precision - 1).map(
        lambda value: Decimal(value).scaleb(-2)
    )


LINES = st.tuples(
    st.integers(-(2**31), 2**31 - 1),
    two_place_decimals(10),
    st.none() | two_place_decimals(5),
)
EXTREME_LINES = list(
    product(
        (2**31 - 1, -(2**31), 1, -1, 0),
        map(Decimal, ("99999999.99", "-99999999.99", "0.01", "12.05", "12.15")),
        map(Decimal, ("999.99", "-999.99", "0.01", "10", "50", "100")),
    )
)


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    )
    return magnitude if value >= 0 else -magnitude


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(lines=st.lists(LINES, min_size=40, max_size=80))
@example(lines=EXTREME_LINES)
def test_line_revenue_is_exact_across_full_column_ranges(spark, lines):
    schema = "id int, quantity int, unit_price decimal(10,2), discount_pct decimal(5,2)"
    lines_df = spark.createDataFrame(
        [(line_id, *line) for line_id, line in enumerate(lines)], schema
    )
    num_copies = 1000
    totals = lines_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
    ).groupBy("id")
    totals = totals.agg(
        F.max(money.net_revenue()),
        F.max(money.rounded_net_revenue()),
        money.line_sum(),
        money.line_sum(rounded=True),
    )
    for line_id, *values in collect_rows(totals.toDF("id", "a", "b", "c", "d")):
        quantity, price, discount = lines[line_id]
        if discount is None:
            assert values == [None] * 4
        else:
            exact = quantity * Fraction(price) * (1 - Fraction(discount) / 100)
            assert list(map(Fraction, values)) == [
                exact,
                round(exact, 2),
                exact * num_copies,
                round(exact, 2) * num_copies,
            ]


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_rounded_ratio_avoids_double_rounding(spark, places):
    numerators = [
        Decimal(text)
        for text in (
            "0",
            "1",
            "-1",
            "5",
            "-15",
            "25",
            "1249996",
            "1250001",
            "0.000001",
            "1e20",
        )
    ]
    denominators = [
        Decimal(text)
        for text in ("0", "2", "3", "-8", "10", "100", "1000", "1e5", "1e7", "0.000003")
    ]
    pairs_df = spark.createDataFrame(
        list(product(numerators, denominators)),
        "top decimal(38,6), bottom decimal(38,6)",
    )
    ratios_df = pairs_df.withColumns(
        {
            "away": money.rounded_ratio("top", "bottom", places),
            "even": money.rounded_ratio("top", "bottom", places, True),
        }
    )
    for numerator, denominator, half_up, half_even in collect_rows(ratios_df):
        if denominator == 0:
            assert (half_up, half_even) == (None, None)
        else:
            exact = Fraction(numerator) / Fraction(denominator)
            assert (Fraction(half_up), Fraction(half_even)) == (
                round_half_away_from_zero(exact, places),
                round(exact, places),
            )


@pytest.mark.parametrize(
    ("label", "cases"),
    [
        (
            labels.lakh_label,
            {"7355000": "₹73.6L", "-7355000": "₹-73.6L", "-4999.999999": "₹0.0L"},
        ),
        (
            labels.thousand_label,
            {"7359500": "₹7360K", "-499.999999": "₹0K", "1e15": "₹1000000000000K"},
        ),
        (
            labels.rupee_label,
            {"1242.5": "₹1,243", "-1234567.5": "₹-1,234,568", "-0.4": "₹0", None: None},
        ),
    ],
)
def test_amount_labels(spark, label, cases):
    labels_df = spark.range(1).select(
        F.array(
            [label(F.lit(amount).cast(money.EXACT_DECIMAL_TYPE)) for amount in cases]
        )
    )
    assert labels_df.first()[0] == list(cases.values())


def test_change_labels_format_zero_as_positive(spark):
    changes_df = spark.sql(
        "SELECT * FROM VALUES (9.3), (-9.3), (0.0), (NULL) AS changes(pct)"
    )
    labels_df = changes_df.select(
        F.array(
            [
                label(F.col("pct"))
                for label in (labels.growth_label, labels.card_label, labels.direction)
            ]
        )
    )
    assert [row[0] for row in labels_df.collect()] == [
        ["+9.3%", "▲ 9.3% vs LY", "up"],
        ["-9.3%", "▼ 9.3% vs LY", "down"],
        ["+0.0%", "▲ 0.0% vs LY", "flat"],
        [None, None, None],
    ]
