"""Exact decimal rounding of the measure helpers against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.money import coupon_discount, rounded_ratio


def exact_round(value: Decimal, places: int) -> Decimal:
    with localcontext() as ctx:
        ctx.prec = 80
        return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


cents = st.integers(min_value=-10**12, max_value=10**12).map(lambda c: Decimal(c).scaleb(-2))
counts = st.integers(min_value=-10**6, max_value=10**6)


DISCOUNT_LIMIT = Decimal(10) ** 16  # decimal(28,12) holds 16 integer digits


def _exact_percent(rpa: Decimal, disc: Decimal, qty: int) -> Decimal:
    with localcontext() as ctx:
        ctx.prec = 80
        return exact_round(rpa * disc / (Decimal(qty) * 100), 12)


_SCHEMA = T.StructType([
    T.StructField("rpa_sat", T.DecimalType(18, 2)),
    T.StructField("discount", T.DecimalType(18, 2)),
    T.StructField("qty", T.LongType()),
])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(cents, cents, counts), min_size=1, max_size=40))
def test_percent_discount_is_exact_to_12_places(spark, rows):
    fits = [r for r in rows if r[2] == 0 or abs(_exact_percent(*r)) < DISCOUNT_LIMIT]
    if not fits:
        return
    df = spark.createDataFrame(fits, _SCHEMA)
    got = df.select(coupon_discount(F.lit("002"), F.col("discount"), F.col("rpa_sat"), F.col("qty")).alias("d")).collect()
    for (rpa, disc, qty), row in zip(fits, got):
        if qty == 0:
            assert row["d"] is None
        else:
            assert row["d"] == _exact_percent(rpa, disc, qty)


def test_percent_discount_beyond_its_type_fails(spark):
    df = spark.createDataFrame([(Decimal("351679905.69"), Decimal("2843494848.08"), 1)], _SCHEMA)
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        df.select(coupon_discount(F.lit("002"), F.col("discount"), F.col("rpa_sat"), F.col("qty"))).collect()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(cents, counts), min_size=1, max_size=40))
def test_money_ratio_rounds_half_away_from_zero(spark, rows):
    schema = T.StructType([T.StructField("gross", T.DecimalType(18, 2)), T.StructField("bills", T.LongType())])
    df = spark.createDataFrame(rows, schema)
    got = df.select(rounded_ratio(F.col("gross"), F.col("bills"), numerator_scale=2).alias("r")).collect()
    for (gross, bills), row in zip(rows, got):
        if bills == 0:
            assert row["r"] == Decimal("0.00")
        else:
            with localcontext() as ctx:
                ctx.prec = 80
                value = gross / Decimal(bills)
            if abs(value) < Decimal(10) ** 16:
                assert row["r"] == exact_round(value, 2)


def test_fixed_and_other_types(spark):
    df = spark.createDataFrame([("001", Decimal("5.50")), ("003", Decimal("5.50")), ("2", Decimal("5.50"))], "t string, d decimal(18,2)")
    got = [r["x"] for r in df.select(coupon_discount(F.col("t"), F.col("d"), F.lit(Decimal("1.00")), F.lit(1)).alias("x")).collect()]
    assert got == [Decimal("5.5"), Decimal("0"), Decimal("0")]
