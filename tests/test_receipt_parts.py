"""Receipt lines dealt out by receipt: bounded tasks, one shuffle, the same rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tillwise.model import RAW_SCHEMAS
from tillwise.operators import mart as M
from tillwise.operators import normalize as N
from tillwise.plans import checks
from tillwise.sources.raw import RawSources


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> str:
    """Made-up receipts with copies, nulls and stores that disagree, and coupons that partly match them."""
    draw = random.Random(4)
    landed = dt.datetime(2024, 3, 1)

    def line(number: int) -> dict:
        return {
            "billnum": f"B{draw.randrange(60)}", "plant": draw.choice(["T1", "T1", "T2", None]), "calday": dt.date(2024, 2, 1), "material": draw.choice(["A", "B", "C", None]),
            "posnr": number, "rpa_sat": draw.choice([Decimal("2.50"), None]), "qty": draw.randrange(1, 4), "loaded_at": landed,
        }

    def coupon(number: int) -> dict:
        return {
            "coupon_id": f"C{number % 40}", "plant": "T1", "billnum": f"B{draw.randrange(90)}", "material": draw.choice("ABCD"),
            "promo_id": draw.choice(["P", "Q", None]), "coupon_date": dt.date(2024, 2, 1), "loaded_at": landed,
        }

    lines = [line(number) for number in range(400)]
    found = {"receipt_lines": lines + lines[:50], "coupons": [coupon(number) for number in range(80)]}
    found["promos"] = [{"promo_id": "P", "material": material, "type_id": "001", "discount": Decimal("1.00")} for material in "AAB"]
    folder = str(tmp_path_factory.mktemp("landing"))
    for name, schema in RAW_SCHEMAS.items():
        rows = [tuple(row[column] for column in schema.fieldNames()) for row in found.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df) -> list[str]:
    return sorted(map(repr, df.collect()))


def test_model_checks_deal_lines_into_more_parts_as_they_grow(spark, landing, monkeypatch):
    monkeypatch.setattr(N, "LINES_AT_ONCE", 9)
    assert N.receipt_parts(RawSources.read(spark, landing).receipt_lines) == 50
    model = checks._model(spark, landing)
    assert {model[table].rdd.getNumPartitions() for table in ("bills_head", "bills_item")} == {50}


def test_bill_lines_shuffle_each_side_once(spark, landing):
    lines = RawSources.read(spark, landing).receipt_lines
    dealt = M.bill_lines(*N.receipt_model(lines, 5))
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    assert rows(dealt) == rows(M.bill_lines(*N.receipt_model(lines)))


def test_parts_change_no_linked_coupon(spark, landing):
    raw = RawSources.read(spark, landing)
    linked = rows(N.link_coupons(raw.coupons, raw.receipt_lines, raw.promos, 5))
    assert linked and linked == rows(N.link_coupons(raw.coupons, raw.receipt_lines, raw.promos))
