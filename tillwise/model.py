"""The retail data model as data: raw landing schemas, model tables, keys, references and rules.

Raw tables are the till, door-counter and coupon exports as they land. Model tables are what the
store mart is built from; each one is derived from the raw tables by the operators in
``tillwise.operators.normalize``. Constraints are declared here once and enforced by the checks
in ``tillwise.operators.quality``, because Parquet tables enforce none of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(8, 2)
# Exact per-coupon discount (12 decimal places) and its per-store sum.
COUPON_AMOUNT = T.DecimalType(28, 12)
DISCOUNT_SUM = T.DecimalType(38, 12)
# Sums of many money values, as reported by analytic queries.
MONEY_SUM = T.DecimalType(28, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw sources, as delivered by the source systems.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "stores": _schema(("plant", T.StringType()), ("store_name", T.StringType())),
    "promo_types": _schema(("type_id", T.StringType()), ("description", T.StringType())),
    "promos": _schema(
        ("promo_id", T.StringType()),
        ("material", T.StringType()),
        ("type_id", T.StringType()),
        ("discount", MONEY),
    ),
    "receipt_lines": _schema(
        ("billnum", T.StringType()),
        ("posnr", T.LongType()),
        ("plant", T.StringType()),
        ("calday", T.DateType()),
        ("material", T.StringType()),
        ("rpa_sat", MONEY),
        ("qty", T.LongType()),
        ("loaded_at", T.TimestampNTZType()),
    ),
    "traffic_intervals": _schema(
        ("plant", T.StringType()),
        ("sensor_id", T.StringType()),
        ("ts", T.TimestampNTZType()),
        ("quantity", T.LongType()),
        ("loaded_at", T.TimestampNTZType()),
    ),
    "coupons": _schema(
        ("coupon_id", T.StringType()),
        ("plant", T.StringType()),
        ("billnum", T.StringType()),
        ("material", T.StringType()),
        ("promo_id", T.StringType()),
        ("coupon_date", T.DateType()),
        ("loaded_at", T.TimestampNTZType()),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# The columns of a receipt line that identify its content; rows equal in all of them are
# transmission copies of one line, whatever their loaded_at.
LINE_CONTENT = ("billnum", "posnr", "plant", "calday", "material", "rpa_sat", "qty")
# Likewise for one door-counter interval.
TRAFFIC_CONTENT = ("plant", "sensor_id", "ts", "quantity")

# The seven model tables the mart is built from, parents first.
MODEL_SCHEMAS: dict[str, T.StructType] = {
    "stores": RAW_SCHEMAS["stores"],
    "promo_types": RAW_SCHEMAS["promo_types"],
    "promos": RAW_SCHEMAS["promos"],
    "bills_head": _schema(("billnum", T.StringType()), ("plant", T.StringType()), ("calday", T.DateType())),
    "bills_item": _schema(
        ("billnum", T.StringType()), ("material", T.StringType()), ("rpa_sat", MONEY), ("qty", T.LongType())
    ),
    "traffic": _schema(("plant", T.StringType()), ("traffic_date", T.DateType()), ("quantity", T.LongType())),
    "coupons": _schema(
        ("coupon_id", T.StringType()),
        ("plant", T.StringType()),
        ("billnum", T.StringType()),
        ("material", T.StringType()),
        ("promo_id", T.StringType()),
        ("coupon_date", T.DateType()),
    ),
}

MODEL_TABLES = tuple(MODEL_SCHEMAS)

# Business key of every model table.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "stores": ("plant",),
    "promo_types": ("type_id",),
    "promos": ("promo_id", "material"),
    "bills_head": ("billnum",),
    "bills_item": ("billnum", "material"),
    "traffic": ("plant", "traffic_date"),
    "coupons": ("coupon_id",),
}


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``child.child_columns`` must equal some ``parent.parent_columns``."""

    child: str
    child_columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


REFERENCES: tuple[Reference, ...] = (
    Reference("promos", ("type_id",), "promo_types", ("type_id",)),
    Reference("bills_head", ("plant",), "stores", ("plant",)),
    Reference("bills_item", ("billnum",), "bills_head", ("billnum",)),
    Reference("traffic", ("plant",), "stores", ("plant",)),
    Reference("coupons", ("plant",), "stores", ("plant",)),
    Reference("coupons", ("billnum", "material"), "bills_item", ("billnum", "material")),
    Reference("coupons", ("promo_id", "material"), "promos", ("promo_id", "material")),
)


# Tables with rows for every receipt. Stored sorted, they compress so well that the size of their files
# says little about memory, so joins on them are hinted to sort and merge instead of broadcasting.
RECEIPT_TABLES = ("bills_head", "bills_item")


@dataclass(frozen=True)
class DomainRule:
    """A value rule on one column; ``op`` is a comparison with ``bound``."""

    table: str
    column: str
    op: str
    bound: int

    @property
    def text(self) -> str:
        return f"{self.op} {self.bound}"


DOMAIN_RULES: tuple[DomainRule, ...] = (
    DomainRule("promos", "discount", ">=", 0),
    DomainRule("bills_item", "rpa_sat", ">=", 0),
    DomainRule("bills_item", "qty", ">", 0),
    DomainRule("traffic", "quantity", ">=", 0),
)

# Promotion kinds with a discount rule: a fixed amount off one unit, or a percentage of the
# unit price. Every other type_id grants no discount.
FIXED_AMOUNT_TYPE = "001"
PERCENT_TYPE = "002"

# The published store mart: column order and types are part of its published interface.
MART_SCHEMA = T.StructType(
    [
        T.StructField("plant", T.StringType(), True),
        T.StructField("store_name", T.StringType(), True),
        T.StructField("gross_revenue", MONEY, True),
        T.StructField("discount", MONEY, True),
        T.StructField("net_revenue", MONEY, True),
        T.StructField("sold_quantity", T.LongType(), True),
        T.StructField("bills_count", T.LongType(), True),
        T.StructField("traffic", T.LongType(), True),
        T.StructField("promo_sold", T.LongType(), True),
        T.StructField("promo_rate_pct", RATE, True),
        T.StructField("avg_items_per_bill", MONEY, True),
        T.StructField("conversion_rate_pct", RATE, True),
        T.StructField("avg_bill_amount", MONEY, True),
        T.StructField("revenue_per_visitor", MONEY, True),
    ]
)

MART_COLUMNS = tuple(field.name for field in MART_SCHEMA.fields)
