"""Exact money arithmetic. Amounts stay decimal; only ratios that are reported unrounded become doubles."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL_TYPE = "decimal(38,6)"
MONEY_DECIMAL_TYPE = "decimal(38,2)"

THOUSAND = 1_000
LAKH = 100_000

Operand = Column | str | int


def _to_column(operand: Operand) -> Column:
    return F.col(operand) if isinstance(operand, str) else F.lit(operand)


def net_revenue() -> Column:
    """Return a line's exact revenue at the price charged, after discount, or null if the discount is null."""
    return F.expr("quantity * unit_price * ((100.00 - discount_pct) * 0.01)")


def rounded_net_revenue() -> Column:
    """Return a line's net revenue rounded to whole paise, using half-even rounding to avoid bias in sums."""
    return F.bround(net_revenue(), 2)


def _split_line_amount(price: str, discounted: bool, rounded: bool) -> Iterable[Column]:
    paise, basis_points = (
        f"cast(rint(double({amount}) * 100) AS BIGINT)"
        for amount in (price, "discount_pct")
    )
    unit_micros = f"({paise} * (10000 - {basis_points if discounted else 0}))"
    fraction = f"({unit_micros} % 1000000 * quantity)"
    rupees = f"({unit_micros} div 1000000 * quantity + {fraction} div 1000000)"
    micros = (
        f"cast(rint({fraction} % 1000000 / 10000) AS BIGINT) * 10000"
        if rounded
        else f"{fraction} % 1000000"
    )
    return map(F.expr, (f"{rupees} div 1000000000", f"{rupees} % 1000000000", micros))


def _sum_amount_parts(parts: Iterable[Column], where: Column | None) -> Column:
    billions, rupees, micros = (
        F.sum(part if where is None else F.when(where, part)) for part in parts
    )
    return (
        billions * F.expr("1000000000BD") + rupees + micros * F.expr("0.000001")
    ).cast(EXACT_DECIMAL_TYPE)


def line_sum(
    price: str = "unit_price",
    discounted: bool = True,
    rounded: bool = False,
    where: Column | None = None,
) -> Column:
    """Return the exact sum of quantity times `price` over order lines, or null if no line has a value.

    `price` is a column or SQL expression with at most two decimal places. By default the result equals the sum of
    `net_revenue`; with `rounded` it equals the sum of `rounded_net_revenue`.

    Spark sums high-precision decimals much more slowly than integers, so each amount is split into billions, rupees
    and millionths, which fit in 64 bits for any column values. Only the three totals are converted to decimal.
    """
    return _sum_amount_parts(_split_line_amount(price, discounted, rounded), where)


def line_subtotal(
    price: str = "unit_price", discounted: bool = True, rounded: bool = False
) -> Column:
    """Return `line_sum` as three integer partial sums, to pre-aggregate small groups for `subtotal_sum`."""
    return F.array(
        [F.sum(part) for part in _split_line_amount(price, discounted, rounded)]
    )


def subtotal_sum(subtotals: str, where: Column | None = None) -> Column:
    """Return the exact sum of a column of `line_subtotal` values."""
    return _sum_amount_parts([F.col(subtotals)[index] for index in range(3)], where)


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def total(amount: Operand, where: Column | None = None) -> Column:
    """Sum `amount`, optionally filtered by `where`. Return 0 if there are no non-null values."""
    amount = _to_column(amount)
    return zero_if_null(F.sum(amount if where is None else F.when(where, amount)))


def safe_divide(numerator: Operand, denominator: Operand) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(part: Operand, whole: Operand) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null if `whole` is 0."""
    return safe_divide(_to_column(part) * 100, whole)


def rounded_ratio(
    numerator: Operand, denominator: Operand, places: int, half_even: bool = False
) -> Column:
    """Return the quotient rounded once to `places` decimal places (at most four), or null if the denominator is 0.

    Spark rounds a quotient of high-precision decimals to six places, so double rounding can turn 0.1249996 into 0.13.
    To avoid this, the quotient is truncated one digit past `places` and a sticky digit is appended, which is non-zero
    if there is a remainder. The result rounds exactly as the true quotient does.
    """
    if not 0 <= places <= 4:
        raise ValueError(f"places must be from 0 to 4, not {places}")
    divisor = _to_column(denominator).cast(EXACT_DECIMAL_TYPE)
    scaled = _to_column(numerator).cast(EXACT_DECIMAL_TYPE) * 10 ** (places + 1)
    remainder = F.try_mod(scaled, divisor)
    digits = F.try_divide(scaled - remainder, divisor) * 10 + (
        F.signum(remainder) * F.signum(divisor)
    ).cast("int")
    round_fn = F.bround if half_even else F.round
    return round_fn(digits / 10 ** (places + 2), places).cast(f"decimal(38,{places})")


def rounded_percent(
    part: Operand, whole: Operand, places: int, half_even: bool = False
) -> Column:
    """Return `part` as a rounded percentage of `whole`, or null if `whole` is 0."""
    return rounded_ratio(_to_column(part) * 100, whole, places, half_even)


def growth_pct(
    current: Operand, prior: Operand, places: int, half_even: bool = False
) -> Column:
    """Return the rounded percentage change from `prior` to `current`, or null if `prior` is 0."""
    return rounded_percent(
        _to_column(current) - _to_column(prior), prior, places, half_even
    )


def scale_to_units(amount: Operand, unit: int, places: int) -> Column:
    """Scale `amount` to thousands, lakhs or another power of ten, rounding half away from zero."""
    rounded = F.round(_to_column(amount), places - Decimal(unit).adjusted())
    return (rounded / unit).cast(f"decimal(38,{places})")
