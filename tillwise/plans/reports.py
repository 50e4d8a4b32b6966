"""Store, product, promotion, calendar and diagnostic reports over a landing folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import analytics as A
from tillwise.operators import baskets as B
from tillwise.operators import history as H
from tillwise.operators import sketches as S
from tillwise.operators import mart as M
from tillwise.operators import monitoring as W
from tillwise.operators import normalize as N
from tillwise.operators import planning as P
from tillwise.operators import repairs as R
from tillwise.sources.raw import RawSources
from tillwise.sources.layout import DEFAULT_END, DEFAULT_START
from tillwise.sources.warehouse import Warehouse, materialize, new_run_id


def _model(spark: SparkSession, source_dir: str) -> tuple[RawSources, M.ModelTables]:
    raw = RawSources.read(spark, source_dir)
    return raw, M.ModelTables.from_raw(raw)


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    _, model = _model(spark, source_dir)
    return M.bill_lines(model.bills_head, model.bills_item)


def _priced(model: M.ModelTables) -> DataFrame:
    return M.coupon_discounts(model.coupons, model.bills_item, model.promos)


def store_monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart per store and calendar month."""
    raw, model = _model(spark, source_dir)
    return A.store_monthly_performance(model, raw.coupons, raw.receipt_lines)


def store_daily_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales, visitors and conversion per store."""
    _, model = _model(spark, source_dir)
    return A.store_daily_performance(M.bill_lines(model.bills_head, model.bills_item), model.traffic)


def store_month_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and receipts by store and month with subtotals and a total."""
    return A.store_month_rollup(_lines(spark, source_dir))


def promo_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Use and cost of each promotion."""
    raw, model = _model(spark, source_dir)
    return A.promo_performance(raw.promos, raw.coupons, _priced(model))


def promo_type_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced coupons and discount per promotion type."""
    _, model = _model(spark, source_dir)
    return A.promo_type_discounts(_priced(model))


def material_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and receipts per product."""
    _, model = _model(spark, source_dir)
    return A.material_sales(model.bills_item)


def top_materials_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best-selling products of each store."""
    return A.top_materials_per_store(_lines(spark, source_dir))


def store_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores ranked by net revenue and by revenue per visitor."""
    mart = materialize(M.store_performance_from_raw(RawSources.read(spark, source_dir)))
    return A.store_revenue_rank(mart)


def daily_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts per 100 visitors per store day with visitors."""
    _, model = _model(spark, source_dir)
    return A.daily_conversion(M.bill_lines(model.bills_head, model.bills_item), model.traffic)


def hourly_traffic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average visitors per store and hour of day."""
    return A.hourly_traffic_profile(RawSources.read(spark, source_dir).traffic_intervals)


def rolling_7day_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily store revenue with its trailing seven-day total."""
    return A.rolling_7day_store_revenue(_lines(spark, source_dir))


def month_to_date_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily store revenue with its month-to-date total."""
    return A.month_to_date_revenue(_lines(spark, source_dir))


def week_over_week_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly store revenue against the week before."""
    return A.week_over_week_growth(_lines(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts per store and basket size."""
    return A.basket_size_distribution(_lines(spark, source_dir))


def header_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts whose lines disagree on store or date."""
    return A.header_conflicts(N.derive_bill_headers(RawSources.read(spark, source_dir).receipt_lines))


def coupon_store_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced coupons credited to a store other than their receipt's."""
    _, model = _model(spark, source_dir)
    return A.coupon_store_mismatch(_priced(model), model.bills_head)


def coupon_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coupons that cannot be linked, with the reason."""
    raw = RawSources.read(spark, source_dir)
    return A.coupon_orphans(raw.coupons, raw.receipt_lines, raw.promos)


def traffic_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Door-counter completeness per store and day."""
    return A.traffic_coverage(RawSources.read(spark, source_dir).traffic_intervals)


def sales_without_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store days with receipts but no counted visitors."""
    _, model = _model(spark, source_dir)
    return A.sales_without_traffic(M.bill_lines(model.bills_head, model.bills_item), model.traffic)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many days after the described day raw rows land."""
    raw = RawSources.read(spark, source_dir)
    return A.late_arrival_report(raw.receipt_lines, raw.traffic_intervals, raw.coupons)


def duplicate_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact and re-sent copies per raw fact table."""
    raw = RawSources.read(spark, source_dir)
    return (
        A.duplicate_rows(raw.receipt_lines, "receipt_lines")
        .unionByName(A.duplicate_rows(raw.traffic_intervals, "traffic_intervals"))
        .unionByName(A.duplicate_rows(raw.coupons, "coupons"))
    )


def bill_amount_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median receipt amount per store."""
    amounts = A.receipt_amounts(_lines(spark, source_dir))
    medians = S.exact_median(amounts, "plant", "amount", scale=3)
    return medians.select("plant", F.col("n").cast("bigint").alias("receipts"), F.col("median").alias("median_amount"))


def approx_bill_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile receipt amount per store."""
    amounts = A.receipt_amounts(_lines(spark, source_dir))
    q = S.approx_quantiles(amounts, "plant", "amount", [0.5, 0.9])
    return q.select(
        "plant",
        F.col("n").cast("bigint").alias("receipts"),
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
    )


def approx_distinct_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct receipts per store."""
    # Copies and items add no new (store, receipt) pair, so the raw lines give the same estimate.
    est = S.approx_distinct(RawSources.read(spark, source_dir).receipt_lines, "plant", "billnum")
    return est.select("plant", F.col("estimate").alias("bills_estimate"))


def store_receipt_sketches(spark: SparkSession, source_dir: str, run: str | None = None) -> DataFrame:
    """Store one sketch of the receipts of every store and sales day; returns the stored table.

    It answers how many different receipts a store had in any range of days
    (:func:`tillwise.operators.sketches.distinct_between`) without the receipt lines. Copies and
    items add no new receipt, so the raw lines are sketched as they are.
    """
    lines = RawSources.read(spark, source_dir).receipt_lines
    warehouse = Warehouse.of(spark)
    sketches = S.daily_distinct_sketches(lines, "plant", "calday", "billnum")
    return spark.read.parquet(warehouse.write_once(sketches, warehouse.path("receipt-sketches", run or new_run_id())))


def distinct_receipts_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct receipts per store and month, quarter and year, from stored daily sketches."""
    found = S.distinct_by_calendar(store_receipt_sketches(spark, source_dir), "plant")
    return found.withColumnRenamed("estimate", "receipts_estimate")


def approx_top_materials(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty products on the most receipt lines."""
    lines = N.clean_receipt_lines(RawSources.read(spark, source_dir).receipt_lines)
    top = S.top_counts(lines, "material", 20)
    return top.select("rank", "material", F.col("count").cast("bigint").alias("lines_estimate"))


def sample_receipts_by_store(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded one-percent sample of whole receipts, drawn per (receipt, store).

    Only the raw lines of drawn receipts are cleaned and summed. A receipt number in use by several
    stores is drawn for each of them, and its items are the same whichever store's line holds them.
    """
    raw = RawSources.read(spark, source_dir).receipt_lines
    drawn = S.sample_groups(raw.select("billnum", "plant"), ["billnum", "plant"], fraction, seed).select("billnum").distinct()
    heads, items = N.receipt_model(raw.join(drawn, "billnum", "left_semi"))
    return M.bill_lines(S.sample_groups(heads, ["billnum", "plant"], fraction, seed), items)


def material_pair_counts(spark: SparkSession, source_dir: str, min_support: float = 0.001) -> DataFrame:
    """Product pairs bought together on at least ``min_support`` of receipts."""
    _, model = _model(spark, source_dir)
    return B.material_pair_counts(model.bills_item, min_support)


def frequent_itemsets(spark: SparkSession, source_dir: str, min_support: float = 0.005) -> DataFrame:
    """All product sets bought together on at least ``min_support`` of receipts."""
    _, model = _model(spark, source_dir)
    return B.frequent_itemsets(model.bills_item, min_support)


def store_segmentation(spark: SparkSession, source_dir: str, segments: int = 4) -> DataFrame:
    """Stores grouped into segments by sales mix, basket size, conversion and promotion use."""
    _, model = _model(spark, source_dir)
    mart = M.store_performance_from_model(model)
    mix = P.top_product_share(M.bill_lines(model.bills_head, model.bills_item))
    return P.store_segments(mart, mix, segments)


def traffic_forecast(spark: SparkSession, source_dir: str, horizon_days: int = 14) -> DataFrame:
    """Forecast daily visitors per store for the two weeks after the data ends."""
    raw = RawSources.read(spark, source_dir)
    return P.traffic_forecast(N.rollup_daily_traffic(raw.traffic_intervals), horizon_days)


def traffic_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the forecast is off on the last two weeks, made from earlier days only."""
    raw = RawSources.read(spark, source_dir)
    return P.forecast_accuracy(N.rollup_daily_traffic(raw.traffic_intervals))


def store_segmentation_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store segments with their members and average measures."""
    return P.segment_profile(store_segmentation(spark, source_dir))


def key_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that match no master row, with the master key they were probably meant to be."""
    return R.key_repairs(RawSources.read(spark, source_dir))


def promo_basket_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average receipt with and without a redeemed coupon, per store."""
    _, model = _model(spark, source_dir)
    return A.promo_basket_uplift(M.bill_lines(model.bills_head, model.bills_item), model.coupons)


def overdiscounted_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt items with more coupons than units, or discounts above their revenue."""
    _, model = _model(spark, source_dir)
    return A.overdiscounted_items(_priced(model))


def month_close_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each store's month moved after it was first reported."""
    return A.month_close_restatements(RawSources.read(spark, source_dir).receipt_lines)


def promo_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many more units of a product buyers take for each percent of coupon discount."""
    _, model = _model(spark, source_dir)
    return P.promo_response(model.bills_item, _priced(model))


def sensor_outages(spark: SparkSession, source_dir: str, start: _dt.date = DEFAULT_START, end: _dt.date = DEFAULT_END) -> DataFrame:
    """Runs of opening hours in which a door counter was silent although visitors were to be expected."""
    raw = RawSources.read(spark, source_dir)
    return W.sensor_outages(raw.stores, raw.traffic_intervals, start, end)


def outage_sales(spark: SparkSession, source_dir: str, start: _dt.date = DEFAULT_START, end: _dt.date = DEFAULT_END) -> DataFrame:
    """Sales days with silent door counters, and their conversion rate corrected for missed visitors."""
    raw, model = _model(spark, source_dir)
    return W.outage_sales(M.bill_lines(model.bills_head, model.bills_item), model.traffic, raw.stores, raw.traffic_intervals, start, end)


def revenue_anomalies(spark: SparkSession, source_dir: str, start: _dt.date = DEFAULT_START, end: _dt.date = DEFAULT_END) -> DataFrame:
    """Store days whose revenue is far from what the store usually takes on that weekday."""
    return W.revenue_anomalies(_lines(spark, source_dir), RawSources.read(spark, source_dir).stores, start, end)


def traffic_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every visitor count that a store day has had in the daily refreshes."""
    return H.traffic_as_of(RawSources.read(spark, source_dir).traffic_intervals)


def mart_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each landing date changed in every store's totals."""
    raw = RawSources.read(spark, source_dir)
    return H.mart_deltas(raw.stores, raw.promos, raw.receipt_lines, raw.traffic_intervals, raw.coupons)


def load_diff(spark: SparkSession, source_dir: str, known_before: _dt.datetime = _dt.datetime(2024, 7, 1, H.REFRESH_HOUR)) -> DataFrame:
    """Receipt items that changed between the load of an earlier refresh and that of all rows.

    `history.load_differences` compares any two stored loads; here both are built and stored first.
    """
    lines = RawSources.read(spark, source_dir).receipt_lines
    parts = N.receipt_parts(lines)
    loads = (materialize(M.bill_lines(*N.receipt_model(rows, parts))) for rows in (lines.filter(F.col("loaded_at") < F.lit(known_before)), lines))
    return H.load_differences(*loads)
