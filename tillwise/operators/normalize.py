"""Normalisation of the raw landing tables into the model tables.

The till export sends one row per scanned line, copies and late re-sends included; door counters
send one row per sensor and hour; coupons arrive as redeemed. These operators turn them into the
model tables the mart reads:

=====================  =====================================================
model table            operator
=====================  =====================================================
bills_head             :func:`derive_bill_headers`
bills_item             :func:`consolidate_bill_items` of :func:`clean_receipt_lines`
traffic                :func:`rollup_daily_traffic`
coupons                :func:`link_coupons`
=====================  =====================================================

All of them are aggregations or semi joins, so Spark combines rows map-side before any shuffle;
none of them collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.model import LINE_CONTENT, MONEY, TRAFFIC_CONTENT


LINES_AT_ONCE = 250_000
"""Receipt lines that one task takes at a time, about, where lines are dealt out by receipt."""


def receipt_parts(receipt_lines: DataFrame) -> int:
    """Into how many parts to deal stored receipt lines, so that a task's memory does not grow with them.

    Lines of few columns compress so well that adaptive execution would join millions of them into
    one task. The lines are counted, for which Spark reads only the footers of Parquet files.
    """
    enough = -(-receipt_lines.count() // LINES_AT_ONCE)
    return max(enough, receipt_lines.sparkSession.sparkContext.defaultParallelism)


def conform_dimension(raw: DataFrame, mapping: dict[str, str], schema: T.StructType) -> DataFrame:
    """Project a source export onto a model table: ``mapping`` names the source column of every
    model column, and each value is cast to its declared type (a value that does not convert
    fails the job under ANSI casts)."""
    missing = [f.name for f in schema.fields if f.name not in mapping]
    if missing:
        raise ValueError(f"no source column for {missing}")
    return raw.select(*[F.col(mapping[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


def clean_receipt_lines(receipt_lines: DataFrame) -> DataFrame:
    """Receipt lines with transmission copies removed.

    Rows equal in all seven content columns (null equal to null) are copies of one line; one row
    is kept, with the earliest ``loaded_at``. Nothing else is filtered or changed.
    """
    return receipt_lines.groupBy(*LINE_CONTENT).agg(F.min("loaded_at").alias("loaded_at"))


def derive_bill_headers(receipt_lines: DataFrame) -> DataFrame:
    """One header per distinct (billnum, plant, calday) found on any receipt line.

    A receipt whose lines disagree on store or date gets one header per combination; the
    primary-key check reports those receipts.
    """
    return receipt_lines.select("billnum", "plant", "calday").distinct()


def consolidate_bill_items(clean_lines: DataFrame) -> DataFrame:
    """One item per (billnum, material) with revenue and quantity summed.

    Takes lines already cleaned of copies. Null values are skipped by the sums; a group whose
    values are all null sums to null. Sums are exact and must fit decimal(18,2).
    """
    return clean_lines.groupBy("billnum", "material").agg(
        F.sum("rpa_sat").cast(MONEY).alias("rpa_sat"),
        F.sum("qty").alias("qty"),
    )


def receipt_model(receipt_lines: DataFrame, parts: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``(bills_head, bills_item)`` from raw receipt lines.

    Copies are removed first, by an aggregation that Spark combines map-side, so a line re-sent
    any number of times shrinks to one row before it is shuffled; items and headers are then
    partial-aggregated by their own keys. No step gathers a receipt, or a group of copies, in
    one task before it has been reduced; a receipt with very many items is split by adaptive
    skew handling when items meet their headers.

    With ``parts`` the lines are dealt into so many parts by receipt instead. All further steps,
    the join of headers and items included, then work within a part, so lines are shuffled once and
    a task holds the distinct lines of its part only. One task reads all lines of a receipt.
    """
    if parts is not None:
        receipt_lines = receipt_lines.repartition(parts, "billnum")
    clean = clean_receipt_lines(receipt_lines)
    return derive_bill_headers(clean), consolidate_bill_items(clean)


def daily_traffic_intervals(traffic_intervals: DataFrame) -> DataFrame:
    """Door-counter intervals with copies removed: one row per (plant, sensor_id, ts, quantity)."""
    return traffic_intervals.select(*TRAFFIC_CONTENT).distinct()


def rollup_daily_traffic(traffic_intervals: DataFrame) -> DataFrame:
    """Visitors per store and calendar day from hourly door-counter rows.

    Copies (equal in plant, sensor_id, ts and quantity) count once. Different quantities for the
    same sensor and hour both count. The day is the date of ``ts`` as stored.
    """
    return (
        daily_traffic_intervals(traffic_intervals)
        .groupBy("plant", F.to_date("ts").alias("traffic_date"))
        .agg(F.sum("quantity").alias("quantity"))
    )


def link_coupons(coupons: DataFrame, receipt_lines: DataFrame, promos: DataFrame, parts: int | None = None) -> DataFrame:
    """Coupons whose receipt line and whose promotion on that product both exist.

    Two semi joins: on (billnum, material) against the receipt lines and on (promo_id, material)
    against the promotions. Kept rows are returned unchanged and as often as they occur; nulls
    never match. The key sets are made distinct first, which Spark does map-side, so repeated
    keys shrink before they are shuffled. With ``parts`` coupons and lines meet in so many parts.
    """
    columns, line_keys = coupons.columns, receipt_lines.select("billnum", "material")
    if parts is not None:
        coupons, line_keys = (side.repartition(parts, "billnum", "material") for side in (coupons, line_keys))
    line_keys = line_keys.distinct()
    promo_keys = promos.select("promo_id", "material").distinct()
    return coupons.join(line_keys, ["billnum", "material"], "left_semi").join(
        promo_keys, ["promo_id", "material"], "left_semi"
    ).select(*columns)


def dedupe_coupons(linked_coupons: DataFrame) -> DataFrame:
    """One row per coupon id: the one first by billnum, material, promo_id, plant, coupon_date,
    loaded_at (ascending, byte order, nulls last).

    A ``min`` over a sort-key struct is an aggregate, so it is combined map-side and a coupon id
    seen on very many rows never gathers them in one task.
    """
    order = ["billnum", "material", "promo_id", "plant", "coupon_date", "loaded_at"]
    key = F.struct(*[item for c in order for item in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))])
    payload = F.struct(*[F.col(c) for c in linked_coupons.columns if c != "coupon_id"])
    best = F.min(F.struct(key.alias("k"), payload.alias("row")))
    return (
        linked_coupons.groupBy("coupon_id")
        .agg(best.alias("best"))
        .select("coupon_id", "best.row.*")
        .select(*linked_coupons.columns)
    )
