"""Exact money and ratio arithmetic as Spark column expressions.

Spark's decimal division keeps only as many fractional digits as fit in 38 total, so a quotient
such as ``rpa_sat * discount / (qty * 100)`` comes back with 6 to 18 decimals and a second
rounding step can move a cent. These helpers round quotients exactly instead: both operands are
turned into whole numbers (their unscaled values), the quotient is rounded half away from zero with
integer remainder arithmetic, and the result is scaled back. Everything stays a built-in
expression, inside whole-stage code generation. Overflow raises under ANSI mode rather than
producing a wrong value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.model import FIXED_AMOUNT_TYPE, PERCENT_TYPE

_WHOLE = "decimal(38,0)"


def whole(col: Column) -> Column:
    """An integral value (bigint or decimal with scale 0) as decimal(38,0)."""
    return col.cast(_WHOLE)


def unscaled(col: Column, scale: int) -> Column:
    """The integer ``col * 10**scale`` for a decimal with at most ``scale`` decimals."""
    return whole(col * F.lit(10**scale))


def half_away_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to a whole number.

    Both operands must be whole numbers and the denominator non-zero; the result is
    decimal(38,0). The rounding is done on absolute values with an exact remainder:
    ``floor((2|n| + |d|) / 2|d|)``, then the sign is restored.
    """
    n = whole(numerator)
    d = whole(denominator)
    x = whole(F.abs(n) * 2 + F.abs(d))
    y = whole(F.abs(d) * 2)
    magnitude = whole((x - x % y) / y)
    negative = (n < 0) != (d < 0)
    return F.when(negative, -magnitude).otherwise(magnitude)


def from_unscaled(value: Column, scale: int, precision: int) -> Column:
    """Turn an integer count of ``10**-scale`` units into decimal(precision, scale), exactly.

    Multiplying a 38-digit whole number by ``10**-scale`` would make Spark drop fractional
    digits, so the shift is done in two steps whose intermediate types stay within 38 digits.
    A value that does not fit the target type raises.
    """
    first = scale // 2
    second = scale - first
    # After the first step the number is still 10**second times the value: same digit count.
    shifted = (value.cast(f"decimal({precision},0)") * F.lit(Decimal(1).scaleb(-first))).cast(
        f"decimal({precision},{first})"
    )
    return (shifted * F.lit(Decimal(1).scaleb(-second))).cast(f"decimal({precision},{scale})")


def rounded_ratio(
    numerator: Column,
    denominator: Column,
    *,
    scale: int = 2,
    precision: int = 18,
    numerator_scale: int = 0,
    multiplier: int = 1,
) -> Column:
    """``multiplier * numerator / denominator`` rounded half away from zero to ``scale`` places.

    The numerator is a decimal with ``numerator_scale`` decimals (0 for counts), the denominator
    a whole number. A zero or missing denominator, or a missing numerator, gives 0: the mart
    reports 0 where a ratio is undefined. The result is decimal(precision, scale).
    """
    shift = scale - numerator_scale
    scaled_num = unscaled(numerator, numerator_scale) * F.lit(multiplier)
    if shift >= 0:
        scaled_num = whole(scaled_num * F.lit(10**shift))
        den = whole(denominator)
    else:
        den = whole(whole(denominator) * F.lit(10 ** (-shift)))
    defined = denominator.isNotNull() & (denominator != 0) & numerator.isNotNull()
    quotient = half_away_quotient(scaled_num, den)
    zero = F.lit(0).cast(f"decimal({precision},{scale})")
    return F.when(defined, from_unscaled(quotient, scale, precision)).otherwise(zero)


def round_money(value: Column, scale: int = 2, precision: int = 18) -> Column:
    """Round an exact decimal half away from zero (Spark's ``round``) and fix its type."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def coupon_discount(type_id: Column, discount: Column, rpa_sat: Column, qty: Column) -> Column:
    """Discount one coupon grants on one unit, exact to 12 decimals, as decimal(28,12).

    Type ``001`` takes the promotion's amount off. Type ``002`` takes ``discount`` percent of
    the unit price ``rpa_sat / qty``; it is null when a factor is null or ``qty`` is 0. Any other
    type grants 0. Nothing is capped.
    """
    # rpa_sat and discount have 2 decimals each: their product has 4, so the exact amount in
    # units of 1e-12 is rpa_u * disc_u * 10**6 / qty with rpa_u, disc_u the cent values.
    product = unscaled(rpa_sat, 2) * unscaled(discount, 2)
    percent_amount = from_unscaled(
        half_away_quotient(whole(product * F.lit(10**6)), qty), 12, 28
    )
    percent_defined = rpa_sat.isNotNull() & discount.isNotNull() & qty.isNotNull() & (qty != 0)
    return (
        F.when(type_id == F.lit(FIXED_AMOUNT_TYPE), discount.cast("decimal(28,12)"))
        .when(
            type_id == F.lit(PERCENT_TYPE),
            F.when(percent_defined, percent_amount).otherwise(F.lit(None).cast("decimal(28,12)")),
        )
        .otherwise(F.lit(0).cast("decimal(28,12)"))
    )
