"""Approximate, sampled and mined results against brute-force answers."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from decimal import Decimal as D

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillwise.operators import analytics as A
from tillwise.operators import baskets as B
from tillwise.operators import mart as M
from tillwise.operators import normalize as N
from tillwise.operators import sketches as S
from tillwise.plans import reports
from tillwise.sources.raw import RawSources, read_raw


@pytest.fixture(scope="module")
def lines(spark, medium_dir):
    model = M.ModelTables.from_raw(RawSources.read(spark, medium_dir))
    return M.bill_lines(model.bills_head, model.bills_item)


def test_distinct_receipt_estimates_are_close(spark, medium_dir, lines):
    exact = {r["plant"]: r["n"] for r in lines.groupBy("plant").agg(F.countDistinct("billnum").alias("n")).collect()}
    est = {r["plant"]: r["bills_estimate"] for r in reports.approx_distinct_bills(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    for plant, n in exact.items():
        if n >= 1000:
            assert abs(est[plant] - n) <= 0.05 * n
        else:
            assert abs(est[plant] - n) <= 50
    again = {r["plant"]: r["bills_estimate"] for r in reports.approx_distinct_bills(spark, medium_dir).collect()}
    assert again == est


def test_quantiles_are_actual_amounts_of_nearby_rank(spark, medium_dir, lines):
    amounts = {}
    for r in A.receipt_amounts(lines).collect():
        amounts.setdefault(r["plant"], []).append(r["amount"])
    for row in reports.approx_bill_amount_quantiles(spark, medium_dir).collect():
        values = sorted(amounts[row["plant"]])
        n = len(values)
        assert row["receipts"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_exact_median_matches_sorting(spark, medium_dir, lines):
    amounts = {}
    for r in A.receipt_amounts(lines).collect():
        amounts.setdefault(r["plant"], []).append(r["amount"])
    got = {r["plant"]: (r["receipts"], r["median_amount"]) for r in reports.bill_amount_median(spark, medium_dir).collect()}
    for plant, values in amounts.items():
        values.sort()
        n = len(values)
        median = (values[(n - 1) // 2] + values[n // 2]) / 2
        assert got[plant] == (n, median.quantize(D("0.001")))


def test_exact_median_with_a_hot_value_and_a_null_group(spark):
    # Made-up amounts: one store where a third of receipts share one amount, and a null store.
    rows = [("S", D("5.00"))] * 400 + [("S", D(i)) for i in range(800)] + [(None, D("1.00")), (None, D("3.00"))]
    df = spark.createDataFrame(rows, "plant string, amount decimal(18,2)")
    got = {r["plant"]: (r["n"], r["median"]) for r in S.exact_median(df, "plant", "amount").collect()}
    values = sorted(v for p, v in rows if p == "S")
    assert got["S"] == (1200, ((values[599] + values[600]) / 2).quantize(D("0.001")))
    assert got[None] == (2, D("2.000"))


def test_top_materials_are_the_heaviest(spark, medium_dir):
    clean = N.clean_receipt_lines(RawSources.read(spark, medium_dir).receipt_lines).filter(F.col("material").isNotNull())
    counts = sorted(((r["count"], r["material"]) for r in clean.groupBy("material").count().collect()), key=lambda t: (-t[0], t[1]))
    total = sum(c for c, _ in counts)
    got = reports.approx_top_materials(spark, medium_dir).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and len(got) <= 20
    exact = dict((m, c) for c, m in counts)
    for r in got:
        assert abs(r["lines_estimate"] - exact[r["material"]]) <= 0.001 * total
    twentieth = counts[19][0]
    must = {m for c, m in counts if c > twentieth + 0.002 * total}
    assert must <= {r["material"] for r in got}


def test_stored_sketches_count_receipts_of_any_period(spark, medium_dir, tmp_path):
    raw = read_raw(spark, medium_dir, "receipt_lines").select("billnum", "plant", "calday").toPandas().dropna()
    sketches = reports.store_receipt_sketches(spark, medium_dir)
    days = sorted(raw["calday"].unique())
    for first, last in ((days[0], days[-1]), (days[5], days[5]), (days[20], days[100])):
        exact = raw[raw["calday"].between(first, last)].groupby("plant")["billnum"].nunique().to_dict()
        found = {r["plant"]: r["estimate"] for r in S.distinct_between(sketches, "plant", first, last).collect() if r["plant"]}
        assert found.keys() == exact.keys()
        assert all(abs(found[plant] - n) <= max(1, 0.05 * n) for plant, n in exact.items())

    found = {(r["plant"], r["period"], r["first_day"]): r["receipts_estimate"] for r in reports.distinct_receipts_any_period(spark, medium_dir).collect()}
    for period, code in (("month", "M"), ("quarter", "Q"), ("year", "Y")):
        starts = pd.to_datetime(raw["calday"]).dt.to_period(code).dt.start_time.dt.date
        exact = raw.groupby(["plant", starts])["billnum"].nunique()
        assert {key[0::2] for key in found if key[1] == period and key[0]} == set(exact.index)
        assert all(abs(found[plant, period, start] - n) <= max(1, 0.05 * n) for (plant, start), n in exact.items())


def test_a_receipt_of_several_days_counts_once(spark):
    day = dt.date(2024, 1, 31)
    rows = [("B1", "S", day), ("B1", "S", day + dt.timedelta(1)), ("B2", "S", day), (None, "S", day), ("B3", "S", None), (None, None, day)]
    sketches = S.daily_distinct_sketches(spark.createDataFrame(rows, "bill string, store string, day date"), "store", "day", "bill")
    found = {(r["store"], r["period"], r["first_day"].month): r["estimate"] for r in S.distinct_by_calendar(sketches, "store").collect()}
    assert found["S", "year", 1] == 2 and found["S", "month", 1] == 2 and found["S", "month", 2] == 1 and found[None, "year", 1] == 0
    assert S.distinct_between(sketches.filter("false"), "store", day, day).count() == 0


def test_sample_keeps_whole_receipts_at_the_rate(spark, medium_dir, lines):
    sample = reports.sample_receipts_by_store(spark, medium_dir)
    kept = sample.select("billnum", "plant").distinct()
    # Whole receipts: every line of a kept receipt is in the sample.
    assert lines.join(kept, ["billnum", "plant"], "left_semi").count() == sample.count()
    per_store = {r["plant"]: r["n"] for r in lines.groupBy("plant").agg(F.countDistinct("billnum").alias("n")).collect()}
    kept_per_store = {r["plant"]: r["n"] for r in kept.groupBy("plant").count().withColumnRenamed("count", "n").collect()}
    for plant, n in per_store.items():
        assert abs(kept_per_store.get(plant, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    again = reports.sample_receipts_by_store(spark, medium_dir)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, sample.collect()), key=str)


def test_frequent_itemsets_match_brute_force(spark):
    # Made-up receipts over five products.
    baskets = {
        "r1": ["a", "b", "c"], "r2": ["a", "b"], "r3": ["a", "c"], "r4": ["b", "c", "d"],
        "r5": ["a", "b", "c", "d"], "r6": ["e"], "r7": ["a", "b", "d"], "r8": ["b", None],
    }
    rows = [(r, m, D("1.00"), 1) for r, items in baskets.items() for m in items]
    items = spark.createDataFrame(rows, "billnum string, material string, rpa_sat decimal(18,2), qty bigint")
    got = {tuple(r["items"]): (r["receipts"], r["support"]) for r in B.frequent_itemsets(items, 0.25).collect()}
    sets = [set(m for m in v if m) for v in baskets.values()]
    total = sum(1 for s in sets if s)
    expected = {}
    universe = sorted(set().union(*sets))
    for size in range(1, len(universe) + 1):
        for combo in itertools.combinations(universe, size):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= 0.25 * total:
                expected[combo] = (n, n / total)
    assert got == expected
    pairs = {(r["material_a"], r["material_b"]): r["receipts"] for r in B.material_pair_counts(items, 0.25).collect()}
    assert pairs == {k: v[0] for k, v in expected.items() if len(k) == 2}


def test_rank_with_ties_nulls_and_a_common_value(spark):
    # Made-up values with ties, nulls and a value shared by a third of the rows.
    rows = [(f"s{i}", D(i % 97) if i % 13 else None) for i in range(3000)] + [(f"h{i}", D("50")) for i in range(1500)]
    ranked = S.descending_rank(spark.createDataFrame(rows, "plant string, v decimal(18,2)"), "v", "r")
    exact = {p: 1 + sum(1 for _, w in rows if w is not None and (v is None or w > v)) for p, v in rows}
    assert {r["plant"]: r["r"] for r in ranked.collect()} == exact
