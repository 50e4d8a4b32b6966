"""The store mart's derived measures as column functions.

Inputs are per-store totals that may be missing (a store without facts); each function fills
them with 0 and returns the published type. Ratios are 0 where their divisor is 0 and are
rounded half away from zero to cents exactly (see :mod:`tillwise.functions.money`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.money import round_money, rounded_ratio
from tillwise.model import MONEY


def zero_filled(total: Column, dtype: str) -> Column:
    """A per-store total, 0 where the store has none."""
    return F.coalesce(total, F.lit(0)).cast(dtype)


def gross_revenue(gross: Column) -> Column:
    return zero_filled(gross, MONEY.simpleString())


def discount(exact_discount: Column) -> Column:
    """The exact discount total, rounded to cents for output."""
    return round_money(zero_filled(exact_discount, "decimal(28,12)"))


def net_revenue(gross: Column, exact_discount: Column) -> Column:
    """Revenue after coupon discounts (not profit): gross minus the unrounded discount."""
    return round_money(gross_revenue(gross) - zero_filled(exact_discount, "decimal(28,12)"))


def promo_rate_pct(promo_sold: Column, sold_quantity: Column) -> Column:
    """Share of units sold on promotion, in percent."""
    return rounded_ratio(zero_filled(promo_sold, "bigint"), zero_filled(sold_quantity, "bigint"), multiplier=100, precision=8)


def avg_items_per_bill(sold_quantity: Column, bills_count: Column) -> Column:
    """Units per receipt."""
    return rounded_ratio(zero_filled(sold_quantity, "bigint"), zero_filled(bills_count, "bigint"))


def conversion_rate_pct(bills_count: Column, traffic: Column) -> Column:
    """Receipts per 100 visitors."""
    return rounded_ratio(zero_filled(bills_count, "bigint"), zero_filled(traffic, "bigint"), multiplier=100, precision=8)


def avg_bill_amount(gross: Column, bills_count: Column) -> Column:
    """Gross revenue per receipt."""
    return rounded_ratio(gross_revenue(gross), zero_filled(bills_count, "bigint"), numerator_scale=2)


def revenue_per_visitor(gross: Column, traffic: Column) -> Column:
    """Gross revenue per visitor."""
    return rounded_ratio(gross_revenue(gross), zero_filled(traffic, "bigint"), numerator_scale=2)
