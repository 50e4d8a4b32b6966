"""Load, gate, publish, layout and CSV jobs: success paths, failure paths and reruns."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import uuid
from decimal import Decimal as D

import fixtures as fx
import pytest

from tillwise.model import  RAW_SCHEMAS
from tillwise.sources.warehouse import Warehouse


@pytest.fixture()
def warehouse(spark):
    return Warehouse.of(spark, root=tempfile.mkdtemp(prefix="tillwise-wh-"), database=f"tw_{uuid.uuid4().hex}")


def raw_folder(spark, tmp_path, **tables):
    """Write raw tables (lists of rows) as Parquet files of a landing folder."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


T0 = dt.datetime(2021, 1, 2, 6, 0)


def golden_raw(spark, tmp_path, items=None, coupons=None, extra_lines=()):
    heads = {b: (p, d) for b, p, d in fx.BILLS_HEAD}
    lines = [(b, i + 1, heads[b][0], heads[b][1], m, r, q, T0) for i, (b, m, r, q) in enumerate(items or fx.BILLS_ITEM)]
    traffic = [(p, "S1", dt.datetime.combine(d, dt.time(10)), q, T0) for p, d, q in fx.TRAFFIC]
    coupon_rows = [c + (T0,) for c in (coupons or fx.COUPONS)]
    return raw_folder(
        spark, tmp_path,
        stores=fx.STORES, promo_types=fx.PROMO_TYPES, promos=fx.PROMOS,
        receipt_lines=lines + list(extra_lines), traffic_intervals=traffic, coupons=coupon_rows,
    )


def _write_csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_command_line_exit_codes(spark, tmp_path):
    from tillwise.__main__ import main

    clean = golden_raw(spark, tmp_path / "clean")
    assert main(["all", "--source", clean]) == 0
    assert main(["publish"]) == 0
    assert main(["load", "--source", clean, "--quarantine"]) == main(["mart"]) == main(["publish"]) == 0
    assert main(["all", "--source", clean, "--quarantine"]) == 0
    unknown = [("B6", 1, "T7", fx.D1, "A", D("5.00"), 1, T0)]
    dirty = golden_raw(spark, tmp_path / "dirty", extra_lines=unknown)
    assert main(["mart", "--source", dirty]) == 1
