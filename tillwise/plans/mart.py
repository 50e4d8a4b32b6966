"""Store-mart jobs over a landing folder of raw tables.

Each function takes a Spark session and the folder holding the raw ``<table>.parquet`` files and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import mart as M
from tillwise.operators import normalize as N
from tillwise.sources.raw import RawSources


def _raw(spark: SparkSession, source_dir: str) -> RawSources:
    return RawSources.read(spark, source_dir)


def clean_receipt_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt lines without transmission copies."""
    return N.clean_receipt_lines(_raw(spark, source_dir).receipt_lines)


def derive_bill_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bills_head model table."""
    return N.derive_bill_headers(_raw(spark, source_dir).receipt_lines)


def consolidate_bill_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bills_item model table."""
    return N.consolidate_bill_items(N.clean_receipt_lines(_raw(spark, source_dir).receipt_lines))


def rollup_daily_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """The traffic model table."""
    return N.rollup_daily_traffic(_raw(spark, source_dir).traffic_intervals)


def link_coupons(spark: SparkSession, source_dir: str) -> DataFrame:
    """The coupons model table (with loaded_at kept)."""
    raw = _raw(spark, source_dir)
    return N.link_coupons(raw.coupons, raw.receipt_lines, raw.promos)


def dedupe_coupons(spark: SparkSession, source_dir: str) -> DataFrame:
    """One linked coupon row per coupon id."""
    raw = _raw(spark, source_dir)
    return N.dedupe_coupons(N.link_coupons(raw.coupons, raw.receipt_lines, raw.promos))


def bill_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt items with their header's store and date."""
    heads, items = N.receipt_model(_raw(spark, source_dir).receipt_lines)
    return M.bill_lines(heads, items)


def store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue, units and receipts per store code."""
    return M.store_sales(bill_lines(spark, source_dir))


def coupon_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each coupon id priced once."""
    raw = _raw(spark, source_dir)
    _, items = N.receipt_model(raw.receipt_lines)
    return M.coupon_discounts(raw.coupons, items, raw.promos)


def store_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded coupon discount per store."""
    return M.store_discounts(coupon_discounts(spark, source_dir))


def store_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors per store."""
    return M.store_traffic(rollup_daily_traffic(spark, source_dir))


def store_coupon_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct linked coupons per store."""
    return M.store_coupon_counts(link_coupons(spark, source_dir))


def store_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store mart, one row per store in plant order."""
    return M.store_performance_from_raw(_raw(spark, source_dir))
