"""The store mart on the hand-worked data set, its dirty variant and single-change edge cases."""

from __future__ import annotations

from decimal import Decimal as D

import fixtures as fx
from pyspark.sql import functions as F

from tillwise.model import MART_COLUMNS, MART_SCHEMA
from tillwise.operators import mart as M
from tillwise.operators import quality as Q


def mart_rows(spark, **changes):
    model = fx.model(spark, **changes)
    return {r["plant"]: tuple(r) for r in M.store_performance_from_model(model).collect()}, model


def test_golden_mart(spark):
    rows, _ = mart_rows(spark)
    assert rows == fx.EXPECTED_MART


def test_mart_schema_and_order(spark):
    mart = M.store_performance_from_model(fx.model(spark))
    assert mart.schema.simpleString() == MART_SCHEMA.simpleString()
    assert [r["plant"] for r in mart.collect()] == sorted(fx.EXPECTED_MART)
    assert tuple(mart.columns) == MART_COLUMNS


def test_golden_mart_passes_every_gate_check(spark):
    model = fx.model(spark)
    gate = Q.quality_gate(M.store_performance_from_model(model), model.bills_item).collect()
    assert [(r["ordinal"], r["check_name"], r["failures"]) for r in gate] == [
        (1, "duplicate mart grain", 0),
        (2, "negative measures", 0),
        (3, "invalid rates", 0),
        (4, "revenue reconciliation", 0),
    ]


def test_dirty_coupons_change_only_promotion_counts(spark):
    rows, model = mart_rows(spark, coupons=fx.COUPONS + fx.DIRTY_COUPONS)
    # Linking keeps the coupons whose receipt line and promotion exist; orphans count nowhere.
    expected = dict(fx.EXPECTED_MART)
    t1 = list(expected["T1"])
    t2 = list(expected["T2"])
    t2[8], t2[9] = 2, D("200.00")
    expected["T2"] = tuple(t2)
    expected["T1"] = tuple(t1)
    assert rows == expected
    gate = {r["check_name"]: r["failures"] for r in Q.quality_gate(M.store_performance_from_model(model), model.bills_item).collect()}
    assert gate["invalid rates"] == 1


def test_coupon_tie_is_broken_by_promotion_id(spark):
    model = fx.model(spark, coupons=fx.COUPONS + fx.DIRTY_COUPONS)
    priced = M.coupon_discounts(model.coupons, model.bills_item, model.promos)
    c1 = priced.filter(F.col("coupon_id") == "C1").collect()
    assert len(c1) == 1 and c1[0]["promo_id"] == "PF" and c1[0]["discount_amount"] == D("50")


def test_average_bill_rounds_half_away_from_zero(spark):
    items = [r if r[:2] != ("B2", "C") else ("B2", "C", D("40.01"), 1) for r in fx.BILLS_ITEM]
    rows, _ = mart_rows(spark, bills_item=items)
    assert rows["T1"][12] == D("175.01")


def test_coupon_credited_to_its_own_store(spark):
    coupons = [c if c[0] != "C4" else ("C4", "T3", "B4", "B", "PP", c[5]) for c in fx.COUPONS]
    rows, _ = mart_rows(spark, coupons=coupons)
    assert rows["T3"][3] == D("1.01") and rows["T3"][4] == D("-1.01")
    assert rows["T2"][3] == D("0.00")


def test_percent_coupon_on_zero_quantity_grants_nothing(spark):
    items = [r if r[:2] != ("B4", "B") else ("B4", "B", D("10.05"), 0) for r in fx.BILLS_ITEM]
    rows, _ = mart_rows(spark, bills_item=items)
    assert rows["T2"][3] == D("0.00")


def test_traffic_below_receipts_gives_conversion_above_100(spark):
    traffic = [r for r in fx.TRAFFIC if r[0] != "T1"] + [("T1", fx.D1, 1)]
    rows, model = mart_rows(spark, traffic=traffic)
    assert rows["T1"][11] == D("200.00")
    assert Q.check_rate_ranges(M.store_performance_from_model(model)).count() == 1


def test_empty_facts_give_zero_rows_for_every_store(spark):
    rows, model = mart_rows(spark, bills_head=[], bills_item=[], traffic=[], coupons=[])
    assert set(rows) == set(fx.EXPECTED_MART)
    for plant, row in rows.items():
        assert row[2:] == (D("0.00"),) * 3 + (0,) * 4 + (D("0.00"),) * 5
    gate = Q.quality_gate(M.store_performance_from_model(model), model.bills_item).collect()
    assert all(r["failures"] == 0 for r in gate)


def test_orphan_item_breaks_reconciliation(spark):
    rows, model = mart_rows(spark, bills_item=fx.BILLS_ITEM + [("B9", "A", D("5.00"), 1)])
    assert rows == fx.EXPECTED_MART
    recon = Q.reconcile_revenue(M.store_performance_from_model(model), model.bills_item).collect()[0]
    assert recon["failures"] == 1 and recon["source_revenue"] - recon["mart_revenue"] == D("5.00")


def test_input_order_does_not_change_the_mart(spark):
    model = fx.model(spark)
    shuffled = M.ModelTables(**{
        name: model.table(name).repartition(3).orderBy(F.rand(5)) for name in ("stores", "promo_types", "promos", "bills_head", "bills_item", "traffic", "coupons")
    })
    assert sorted(map(tuple, M.store_performance_from_model(shuffled).collect())) == sorted(fx.EXPECTED_MART.values())


def test_conform_dimension_maps_and_casts(spark):
    from tillwise.model import RAW_SCHEMAS
    from tillwise.operators.normalize import conform_dimension

    # Made-up export with its own column names and text-typed amounts.
    raw = spark.createDataFrame([("P1", "A", "001", "5.50"), ("P2", "B", "002", None)], "id string, sku string, kind string, amount string")
    promos = conform_dimension(raw, {"promo_id": "id", "material": "sku", "type_id": "kind", "discount": "amount"}, RAW_SCHEMAS["promos"])
    assert promos.schema == RAW_SCHEMAS["promos"]
    assert [tuple(r) for r in promos.orderBy("promo_id").collect()] == [("P1", "A", "001", D("5.50")), ("P2", "B", "002", None)]
