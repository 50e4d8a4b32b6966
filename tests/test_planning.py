"""The visitor forecast on held-out days, and store segments."""

from __future__ import annotations

import datetime as dt

from tillwise.model import MODEL_SCHEMAS
from tillwise.operators import planning as P
from tillwise.plans import reports
from tillwise.sources.raw import RawSources


def test_forecast_is_as_good_as_the_week_before(spark, medium_dir):
    rows = reports.traffic_forecast_accuracy(spark, medium_dir).collect()
    assert rows and all(len(r["forecast"]) == 14 and min(r["forecast"]) >= 0 for r in rows)
    assert sum(r["mean_abs_error"] for r in rows) <= 1.1 * sum(r["naive_abs_error"] for r in rows)


def test_every_counted_store_gets_a_forecast(spark):
    monday = dt.date(2024, 1, 1)
    steady = [("A", monday + dt.timedelta(days), 10 if days % 7 else 0) for days in range(70)]
    rows = [*steady, ("closed", monday, 50), ("null count", monday, None), (None, monday, 5)]
    forecast = P.traffic_forecast(spark.createDataFrame(rows, MODEL_SCHEMAS["traffic"]), 7, weekday_shrink=0.0).collect()
    found = {(r["plant"], r["forecast_date"].weekday()): round(r["visitors_forecast"], 6) for r in forecast}
    assert len(found) == 21
    assert [found["A", day] for day in range(7)] == [0, 10, 10, 10, 10, 10, 10]
    assert {v for (plant, _), v in found.items() if plant != "A"} == {0}
    accuracy = P.forecast_accuracy(spark.createDataFrame([], MODEL_SCHEMAS["traffic"]))
    assert accuracy.count() == 0


def test_segments_cover_every_store_and_repeat(spark, medium_dir):
    first = {r["plant"]: r["segment"] for r in reports.store_segmentation(spark, medium_dir).collect()}
    stores = {r["plant"] for r in RawSources.read(spark, medium_dir).stores.collect()}
    assert set(first) == stores
    assert set(first.values()) <= set(range(4))
    again = {r["plant"]: r["segment"] for r in reports.store_segmentation(spark, medium_dir).collect()}
    assert again == first


def test_segment_profile_adds_up(spark, medium_dir):
    rows = reports.store_segmentation_profile(spark, medium_dir).collect()
    stores = sorted(r["plant"] for r in RawSources.read(spark, medium_dir).stores.collect())
    assert [r["segment"] for r in rows] == list(range(1, len(rows) + 1)) and 2 <= len(rows) < len(stores)
    assert sorted(p for r in rows for p in r["plants"]) == stores
    receipts = [r["avg_bill_amount"] for r in rows]
    assert receipts == sorted(receipts, reverse=True)
