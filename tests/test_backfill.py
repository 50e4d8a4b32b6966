"""Replacing a month of stored sales: the mart follows, and failures leave everything as it was."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import fixtures as fx
import pytest

from tillwise.__main__ import _arguments
from tillwise.model import RAW_SCHEMAS
from tillwise.sources.warehouse import Warehouse

T0 = dt.datetime(2021, 3, 1, 6, 0)


@pytest.fixture()
def warehouse(spark):
    return Warehouse.of(spark, root=tempfile.mkdtemp(prefix="tillwise-wh-"), database=f"tw_{uuid.uuid4().hex}")


def write_landing(spark, folder, lines, coupons):
    tables = {
        "stores": fx.STORES,
        "promo_types": fx.PROMO_TYPES,
        "promos": fx.PROMOS,
        "receipt_lines": lines,
        "traffic_intervals": [(p, "S1", dt.datetime.combine(d, dt.time(10)), q, T0) for p, d, q in fx.TRAFFIC],
        "coupons": [c + (T0,) for c in coupons],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_arguments_of_the_command_line():
    export = ["--source", "/exports/march"]
    assert _arguments(["month", "--month", "2024-03", *export]).month == dt.date(2024, 3, 1)
    for wrong in (["month", *export], ["month", "--month", "2024-03"], ["all", "--month", "2024-03", *export], ["all", "--keep-lines", *export]):
        with pytest.raises(SystemExit):
            _arguments(wrong)
