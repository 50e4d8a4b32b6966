"""A tiny hand-built retail data set whose mart is worked out by hand.

Five stores, three promotion types and a handful of receipts, door counts and coupons. The
values exercise: a receipt without lines, a coupon of a type with no discount rule, a discount
that rounds half away from zero, a store with visitors only, a store with nothing, and a store
whose discount exceeds its revenue.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

from tillwise.model import MODEL_SCHEMAS, RAW_SCHEMAS
from tillwise.operators.mart import ModelTables
from tillwise.operators.normalize import link_coupons

D1 = dt.date(2021, 1, 1)
D2 = dt.date(2021, 2, 1)

STORES = [("T1", "One"), ("T2", "Two"), ("T3", "Three"), ("T4", "Four"), ("T9", "Nine")]
PROMO_TYPES = [("001", "fixed"), ("002", "percent"), ("003", "other")]
PROMOS = [("PF", "A", "001", D("50.00")), ("PP", "A", "002", D("10.00")), ("PP", "B", "002", D("10.00")), ("PX", "C", "003", D("99.00"))]
BILLS_HEAD = [("B1", "T1", D1), ("B2", "T1", D2), ("B3", "T1", D2), ("B4", "T2", D1), ("B5", "T4", D1)]
BILLS_ITEM = [("B1", "A", D("300.00"), 3), ("B1", "B", D("10.00"), 3), ("B2", "C", D("40.00"), 1), ("B4", "B", D("10.05"), 1), ("B5", "A", D("2.01"), 2)]
TRAFFIC = [("T1", D1, 10), ("T1", D2, 20), ("T2", D1, 8), ("T3", D1, 5)]
COUPONS = [
    ("C1", "T1", "B1", "A", "PF", D1),
    ("C2", "T1", "B1", "B", "PP", D1),
    ("C3", "T1", "B2", "C", "PX", D2),
    ("C4", "T2", "B4", "B", "PP", D1),
    ("C5", "T4", "B5", "A", "PF", D1),
]
# Extra coupons of the dirty variant: a tie on receipt line resolved by promotion id, an id
# seen at a second store, a row sorting first but without a receipt line, and an orphan.
DIRTY_COUPONS = [
    ("C1", "T1", "B1", "A", "PP", D1),
    ("C2", "T2", "B4", "B", "PP", D1),
    ("C5", "T4", "B0", "A", "PF", D1),
    ("C6", "T1", "B0", "A", "PF", D1),
]

# Expected mart rows: plant, name, gross, discount, net, units, bills, traffic, promo_sold,
# promo %, items per bill, conversion %, average bill, revenue per visitor.
EXPECTED_MART = {
    "T1": ("T1", "One", D("350.00"), D("50.33"), D("299.67"), 7, 2, 30, 3, D("42.86"), D("3.50"), D("6.67"), D("175.00"), D("11.67")),
    "T2": ("T2", "Two", D("10.05"), D("1.01"), D("9.05"), 1, 1, 8, 1, D("100.00"), D("1.00"), D("12.50"), D("10.05"), D("1.26")),
    "T3": ("T3", "Three", D("0.00"), D("0.00"), D("0.00"), 0, 0, 5, 0, D("0.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00")),
    "T4": ("T4", "Four", D("2.01"), D("50.00"), D("-47.99"), 2, 1, 0, 1, D("50.00"), D("2.00"), D("0.00"), D("2.01"), D("0.00")),
    "T9": ("T9", "Nine", D("0.00"), D("0.00"), D("0.00"), 0, 0, 0, 0, D("0.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00")),
}


def frame(spark: SparkSession, table: str, rows: list, raw: bool = False) -> DataFrame:
    schema = RAW_SCHEMAS[table] if raw else MODEL_SCHEMAS[table]
    return spark.createDataFrame(rows, schema)


def model(spark: SparkSession, **changes: list) -> ModelTables:
    """The golden model tables, with any table replaced by the rows given for it."""
    rows = {
        "stores": STORES,
        "promo_types": PROMO_TYPES,
        "promos": PROMOS,
        "bills_head": BILLS_HEAD,
        "bills_item": BILLS_ITEM,
        "traffic": TRAFFIC,
        "coupons": COUPONS,
    }
    rows.update(changes)
    tables = {name: frame(spark, name, r) for name, r in rows.items()}
    # The coupons model table holds the linked coupons, as when built from raw rows.
    tables["coupons"] = link_coupons(tables["coupons"], tables["bills_item"], tables["promos"])
    return ModelTables(**tables)
