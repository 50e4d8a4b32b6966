"""What deliveries changed: deltas add up to the mart, and two loads differ just where they were changed."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillwise.model import RAW_SCHEMAS
from tillwise.operators import history as H
from tillwise.operators import mart as M
from tillwise.plans import reports
from tillwise.sources.raw import RawSources


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_deltas_add_up_to_the_mart_of_every_date(spark, request, folder):
    source = request.getfixturevalue(folder)
    raw = RawSources.read(spark, source)
    deltas = reports.mart_deltas(spark, source).collect()
    assert all(any(row[c] for c in H.DELTAS) for row in deltas)
    assert len({(row["landing_date"], row["plant"]) for row in deltas}) == len(deltas)
    dates = sorted({row["landing_date"] for row in deltas})
    for date in [dates[0], *dates[1 :: len(dates) // 5], dates[-1]]:
        landed = lambda table: table.filter(F.to_date("loaded_at") <= F.lit(date))
        known = replace(raw, **{name: landed(raw.table(name)) for name in ("receipt_lines", "traffic_intervals", "coupons")})
        expected = {row["plant"]: tuple(row[c] for c in H.DELTAS) for row in M.store_performance_from_raw(known).collect()}
        totals = defaultdict(lambda: (0,) * len(H.DELTAS))
        for row in deltas:
            if row["landing_date"] <= date:
                totals[row["plant"]] = tuple(a + row[c] for a, c in zip(totals[row["plant"]], H.DELTAS, strict=True))
        assert {plant: totals[plant] for plant in expected} == expected, date


def test_a_discount_moves_when_an_earlier_match_lands(spark):
    days = [dt.datetime(2024, 1, day, 9) for day in range(1, 5)]
    sale = dt.date(2024, 1, 1)
    frame = lambda table, rows: spark.createDataFrame(rows, RAW_SCHEMAS[table])
    lines = [("B2", 1, "S1", sale, "A", D("10.00"), 1, days[0]), ("B1", 1, "S2", sale, "A", D("20.00"), 1, days[2]), ("B1", 2, "S2", sale, "A", D("40.00"), 1, days[3])]
    coupons = [("C", "S1", "B2", "A", "P", sale, days[1]), ("C", "S2", "B1", "A", "P", sale, days[0])]
    found = H.mart_deltas(
        frame("stores", [("S1", "one"), ("S2", "two")]), frame("promos", [("P", "A", "002", D("10.00"))]),
        frame("receipt_lines", lines), frame("traffic_intervals", []), frame("coupons", coupons),
    )
    discounts = {(row["landing_date"].day, row["plant"]): row["discount"] for row in found.collect()}
    # On the last day the item grows to 60.00 for two units, a unit price of 30.00.
    assert discounts == {(1, "S1"): 0, (2, "S1"): 1, (3, "S1"): -1, (3, "S2"): 2, (4, "S2"): 1}


def test_receipt_lines_are_shuffled_once_for_sales_and_coupons(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    tables = ("stores", "promos", "receipt_lines", "traffic_intervals", "coupons")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = H.mart_deltas(*[spark.createDataFrame([], RAW_SCHEMAS[t]) for t in tables])._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    shuffled = re.findall(r"(ReusedExchange \[.*\], )?Exchange hashpartitioning\(billnum#\d+, posnr#", plan)
    assert shuffled.count("") == 1


def test_coupons_and_lines_without_product_or_landing_time(spark):
    # Made-up rows: a line and a coupon that name no product, and a line without landing time before a dated one.
    day, sale = dt.datetime(2024, 1, 2, 9), dt.date(2024, 1, 1)
    frame = lambda table, rows: spark.createDataFrame(rows, RAW_SCHEMAS[table])
    lines = [("B1", 1, "S1", sale, None, D("7.00"), 1, day), ("B1", 2, "S1", sale, "A", D("10.00"), 1, None), ("B1", 3, "S1", sale, "A", D("30.00"), 1, day)]
    coupons = [("C1", "S1", "B1", None, "P", sale, day), ("C2", "S1", "B1", "A", "P", sale, day)]
    found = H.totals_by_landing(
        frame("stores", [("S1", "one")]), frame("promos", [("P", "A", "002", D("10.00")), ("P", None, "002", D("10.00"))]),
        frame("receipt_lines", lines), frame("traffic_intervals", []), frame("coupons", coupons),
    )
    totals = {row["landed"]: (row["promo_sold"], row["discount"]) for row in found.collect()}
    assert totals[day.date()] == (1, D("2.00"))


def test_load_differences(spark):
    schema = "billnum string, plant string, calday date, material string, rpa_sat decimal(18,2), qty bigint"
    day = dt.date(2024, 1, 1)
    old = [("1", "S", day, "A", D(1), 1), ("2", None, None, None, None, 1), ("3", "S", day, "A", D(0), 1), ("4", "S", day, "A", D(5), 2), ("5", "T", day, "A", D(5), 2)]
    new = [("1", "S", day, "A", D(1), 1), ("2", None, None, None, D(0), 1), ("3", "S", day, "A", D(0), 1), ("6", None, day, "A", None, None), ("5", "T", day, "A", D(5), 2)]
    a, b = (spark.createDataFrame(rows, schema) for rows in (old, new))
    found = sorted(map(tuple, H.load_differences(a, b).collect()))
    assert found == [
        ("2", None, None, None, "changed", None, D(0), 1, 1),
        ("4", "S", day, "A", "removed", D(5), None, 2, None),
        ("6", None, day, "A", "added", None, None, None, None),
    ]
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    back = [(*r[:4], other[r[4]], r[6], r[5], r[8], r[7]) for r in H.load_differences(b, a).collect()]
    assert sorted(back) == found
    assert H.load_differences(a, a).count() == 0
