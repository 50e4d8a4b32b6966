"""The store-performance mart and the per-store totals it is assembled from.

Each fact is aggregated to one row per store **before** it meets the others, so totals never fan
out, and the store list is the preserved side of the final joins, so every store appears:

    stores ────────────────────────────────────────────── ┐
    bills_head ⋈ bills_item ─────────────── store_sales ──┤
    coupons ⋈ bills_item ⋈ promos ─ first match ─ price ──┼─ left joins on plant ─ measures ─ sort
    traffic ─────────────────────────────── store_traffic ┤
    linked coupons ──────────────── store_coupon_counts ──┘

The per-store totals are tiny (one row per store code found in the facts), so the final left
joins are left to adaptive execution, which broadcasts them at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import measures
from tillwise.functions.money import coupon_discount
from tillwise.model import COUPON_AMOUNT, DISCOUNT_SUM, MART_COLUMNS, MART_SCHEMA, MONEY
from tillwise.operators.normalize import daily_traffic_intervals, link_coupons, receipt_model, rollup_daily_traffic
from tillwise.sources.raw import RawSources


def bill_lines(bills_head: DataFrame, bills_item: DataFrame) -> DataFrame:
    """Receipt items with the store and date of their header; one row per (header, item) pair.

    Both sides grow with the receipts, so neither is broadcast, however small its files are.
    """
    return bills_head.hint("merge").join(bills_item, "billnum", "inner").select(
        "billnum", "plant", "calday", "material", "rpa_sat", "qty"
    )


def store_sales(lines: DataFrame) -> DataFrame:
    """Gross revenue, units and distinct receipts per store code found in ``bill_lines``."""
    return lines.groupBy("plant").agg(
        F.sum("rpa_sat").cast(MONEY).alias("gross_revenue"),
        F.sum("qty").alias("sold_quantity"),
        F.countDistinct("billnum").alias("bills_count"),
    )


def _nulls_last(*cols: str) -> list:
    return [item for c in cols for item in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))]


def coupon_discounts(coupons: DataFrame, bills_item: DataFrame, promos: DataFrame) -> DataFrame:
    """Price each coupon id once: its first match to a receipt item and a promotion, and the
    exact discount that match grants.

    A coupon joins ``bills_item`` on (billnum, material) and ``promos`` on (promo_id, material).
    Of all matches of one coupon id the first by billnum, material, promo_id, plant, type_id,
    discount (byte order, nulls last) is kept. The choice is an aggregate over a sort-key struct,
    so it is combined map-side and needs no window over a possibly huge coupon id.
    """
    wanted = coupons.select("coupon_id", "plant", "billnum", "material", "promo_id").filter(
        F.col("material").isNotNull()
    )
    items = bills_item.select(
        F.col("billnum").alias("i_billnum"), F.col("material").alias("i_material"), "rpa_sat", "qty"
    )
    # Null-safe equality on material (coupon materials are never null here) keeps Spark from
    # adding a material filter to the items plan, which then stays identical to the one the
    # store sales read, so both can share one shuffle of the receipt lines.
    on_item = (F.col("billnum") == F.col("i_billnum")) & F.col("material").eqNullSafe(F.col("i_material"))
    matches = (
        wanted.join(items, on_item)
        .drop("i_billnum", "i_material")
        .join(promos.select("promo_id", "material", "type_id", "discount"), ["promo_id", "material"])
    )
    key = F.struct(*_nulls_last("billnum", "material", "promo_id", "plant", "type_id", "discount"))
    payload = F.struct("plant", "billnum", "material", "promo_id", "type_id", "rpa_sat", "qty", "discount")
    first = (
        matches.groupBy("coupon_id")
        .agg(F.min(F.struct(key.alias("k"), payload.alias("m"))).alias("first"))
        .select("coupon_id", "first.m.*")
    )
    return first.select(
        "coupon_id",
        "plant",
        "billnum",
        "material",
        "promo_id",
        "type_id",
        "rpa_sat",
        "qty",
        "discount",
        coupon_discount(F.col("type_id"), F.col("discount"), F.col("rpa_sat"), F.col("qty"))
        .cast(COUPON_AMOUNT)
        .alias("discount_amount"),
    )


def store_discounts(priced_coupons: DataFrame) -> DataFrame:
    """Exact, unrounded coupon discount per coupon store."""
    return priced_coupons.groupBy("plant").agg(
        F.sum("discount_amount").cast(DISCOUNT_SUM).alias("discount")
    )


def store_traffic(traffic: DataFrame) -> DataFrame:
    """Visitors per store over all days."""
    return traffic.groupBy("plant").agg(F.sum("quantity").alias("traffic"))


def store_coupon_counts(linked_coupons: DataFrame) -> DataFrame:
    """Distinct coupons redeemed per store; an id seen at two stores counts at both."""
    return linked_coupons.groupBy("plant").agg(F.countDistinct("coupon_id").alias("promo_sold"))


@dataclass(frozen=True)
class StoreTotals:
    """The four per-store aggregates the mart joins to the store list."""

    sales: DataFrame
    discounts: DataFrame
    traffic: DataFrame
    coupon_counts: DataFrame


def store_spine(stores: DataFrame, totals: StoreTotals) -> DataFrame:
    """Every store with its four totals; stores without facts get nulls here."""
    spine = stores.select("plant", "store_name")
    for total in (totals.sales, totals.discounts, totals.traffic, totals.coupon_counts):
        spine = spine.join(total, "plant", "left")
    return spine


def mart_measures(spine: DataFrame, keys: tuple[str, ...] = ("plant", "store_name")) -> DataFrame:
    """The 14 mart columns from the joined totals.

    Missing totals are 0; every ratio is 0 where its divisor is 0; money and ratios are rounded
    half away from zero to cents once, at the end. ``net_revenue`` subtracts the unrounded
    discount. ``keys`` are the grouping columns carried through.
    """
    gross, disc = F.col("gross_revenue"), F.col("discount")
    units, bills = F.col("sold_quantity"), F.col("bills_count")
    visitors, coupons = F.col("traffic"), F.col("promo_sold")
    return spine.select(
        *[F.col(k) for k in keys],
        measures.gross_revenue(gross).alias("gross_revenue"),
        measures.discount(disc).alias("discount"),
        measures.net_revenue(gross, disc).alias("net_revenue"),
        measures.zero_filled(units, "bigint").alias("sold_quantity"),
        measures.zero_filled(bills, "bigint").alias("bills_count"),
        measures.zero_filled(visitors, "bigint").alias("traffic"),
        measures.zero_filled(coupons, "bigint").alias("promo_sold"),
        measures.promo_rate_pct(coupons, units).alias("promo_rate_pct"),
        measures.avg_items_per_bill(units, bills).alias("avg_items_per_bill"),
        measures.conversion_rate_pct(bills, visitors).alias("conversion_rate_pct"),
        measures.avg_bill_amount(gross, bills).alias("avg_bill_amount"),
        measures.revenue_per_visitor(gross, visitors).alias("revenue_per_visitor"),
    )


def to_mart_schema(mart: DataFrame) -> DataFrame:
    """Fix the 14 columns to the published order and types; a value that does not fit raises."""
    return mart.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MART_SCHEMA.fields])


@dataclass(frozen=True)
class ModelTables:
    """The seven model tables (lazy), derived from the raw sources."""

    stores: DataFrame
    promo_types: DataFrame
    promos: DataFrame
    bills_head: DataFrame
    bills_item: DataFrame
    traffic: DataFrame
    coupons: DataFrame
    # Visitors per store straight from the intervals, when the raw intervals are at hand: the
    # same sums as rolling up days first, with one aggregation less.
    store_traffic: DataFrame | None = None

    @classmethod
    def from_raw(cls, raw: RawSources, parts: int | None = None) -> "ModelTables":
        """The model of ``raw``; with ``parts`` receipts are dealt into so many parts, see `receipt_model`."""
        heads, items = receipt_model(raw.receipt_lines, parts)
        return cls(
            stores=raw.stores,
            promo_types=raw.promo_types,
            promos=raw.promos,
            bills_head=heads,
            bills_item=items,
            traffic=rollup_daily_traffic(raw.traffic_intervals),
            coupons=link_coupons(raw.coupons, raw.receipt_lines, raw.promos, parts).drop("loaded_at"),
            store_traffic=store_traffic(daily_traffic_intervals(raw.traffic_intervals)),
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def store_totals(model: ModelTables) -> StoreTotals:
    """The four per-store aggregates from the model tables.

    Coupons are priced from the linked coupons: a coupon prices only if it matches both a
    receipt item and a promotion on that product, which is exactly what linking keeps, so
    pricing all coupon rows would give the same result with a larger join.
    """
    return StoreTotals(
        sales=store_sales(bill_lines(model.bills_head, model.bills_item)),
        discounts=store_discounts(coupon_discounts(model.coupons, model.bills_item, model.promos)),
        traffic=model.store_traffic if model.store_traffic is not None else store_traffic(model.traffic),
        coupon_counts=store_coupon_counts(model.coupons),
    )


def store_performance(stores: DataFrame, totals: StoreTotals) -> DataFrame:
    """The store mart: one row per store, sorted by plant, with the 14 published columns."""
    return to_mart_schema(mart_measures(store_spine(stores, totals))).orderBy("plant").select(*MART_COLUMNS)


def store_performance_from_model(model: ModelTables) -> DataFrame:
    """The store mart from the seven model tables."""
    return store_performance(model.stores, store_totals(model))


def store_performance_from_raw(raw: RawSources) -> DataFrame:
    """The store mart straight from the raw landing tables."""
    return store_performance_from_model(ModelTables.from_raw(raw))
