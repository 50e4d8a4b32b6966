"""Watching the sources: silent door counters, the sales days they spoil, and unusual store days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.model import MONEY_SUM
from tillwise.operators.normalize import daily_traffic_intervals

OPENS, CLOSES = 8, 21
"""First and last opening hour of a day."""

HOURS = CLOSES - OPENS + 1
LEAST_MISSED = 5
ODD_SPREADS = 5

COUNTER = ["plant", "sensor_id"]
_MEDIAN = "decimal(28,4)"


def _moment(hour: Column, start: _dt.date) -> Column:
    """The time at which the opening hour of this number begins; hour 0 is the range's first."""
    day = F.date_add(F.lit(start), F.floor(hour / HOURS).cast("int")).cast("timestamp_ntz")
    return day + F.make_dt_interval(hours=(F.pmod(hour, F.lit(HOURS)) + OPENS).cast("int"))


def _outages(stores: DataFrame, traffic_intervals: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every outage as a range of numbered opening hours, with what its hours miss.

    ``expected`` holds, for each k, the counter's visitors in the first k opening hours of all days
    together; divided by ``days`` that is what an average day has. The visitors missed in any range of hours
    follow from two such sums, so no hour is ever listed.
    """
    hour_of_day = F.hour("ts")
    counted = (
        daily_traffic_intervals(traffic_intervals)
        .filter(F.col("quantity").isNotNull() & (F.col("ts") >= F.lit(start).cast("timestamp_ntz")) & (F.col("ts") < F.lit(end).cast("timestamp_ntz")))
        .filter(hour_of_day.between(OPENS, CLOSES))
        .join(stores.select("plant"), "plant", "left_semi")
        .groupBy(*COUNTER, (F.date_diff("ts", F.lit(start)) * HOURS + hour_of_day - OPENS).alias("hour"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    last = (end - start).days * HOURS - 1
    up_to = [F.sum(F.when(F.pmod("hour", F.lit(HOURS)) < k, F.col("quantity")).otherwise(0)) for k in range(HOURS + 1)]
    days = (end - start).days - F.floor(F.min("hour") / HOURS)
    profiles = counted.groupBy(*COUNTER).agg(F.array(*up_to).alias("expected"), days.alias("days"))
    following = F.lead("hour", 1, last + 1).over(Window.partitionBy(*COUNTER).orderBy("hour"))
    silent = counted.select(*COUNTER, (F.col("hour") + 1).alias("first"), (following - 1).alias("last")).filter("first <= last")
    return silent.join(profiles, COUNTER).filter(missed(F.col("first"), F.col("last")) >= LEAST_MISSED * F.col("days"))


def missed(first: Column, last: Column) -> Column:
    """``days`` times the visitors missed in the hours from ``first`` to ``last``, a whole number."""
    before = lambda hour: F.floor(hour / HOURS) * F.get("expected", F.lit(HOURS)) + F.get("expected", F.pmod(hour, F.lit(HOURS)).cast("int"))
    return before(last + 1) - before(first)


def sensor_outages(stores: DataFrame, traffic_intervals: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Runs of opening hours in [start, end) without a count, in which at least LEAST_MISSED visitors were to be expected.

    A counter's hours are judged from its first reported one on. An hour is expected to bring what
    the counter sees at that hour on an average day since then. Counters of unknown stores are left out.
    """
    first, last = F.col("first"), F.col("last")
    return _outages(stores, traffic_intervals, start, end).select(
        *COUNTER,
        _moment(first, start).alias("first_hour"),
        _moment(last, start).alias("last_hour"),
        (last - first + 1).cast("bigint").alias("silent_hours"),
        (missed(first, last) / F.col("days")).cast("double").alias("missed_visitors"),
    )


def outage_sales(lines: DataFrame, traffic: DataFrame, stores: DataFrame, traffic_intervals: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Sales days that an outage of the store's counters overlaps, with conversion as counted and as corrected.

    Outages are cut at midnight, so that they meet the sales of ``lines`` by store and day.
    """
    cut = _outages(stores, traffic_intervals, start, end).withColumn(
        "day", F.explode(F.sequence(F.floor(F.col("first") / HOURS), F.floor(F.col("last") / HOURS)))
    )
    cut = cut.withColumns({"first": F.greatest("first", F.col("day") * HOURS), "last": F.least("last", F.col("day") * HOURS + HOURS - 1)})
    silent = cut.groupBy("plant", F.date_add(F.lit(start), F.col("day").cast("int")).alias("calday")).agg(
        F.countDistinct("sensor_id").alias("silent_counters"),
        F.sum(F.col("last") - F.col("first") + 1).cast("bigint").alias("silent_hours"),
        F.sum((missed(F.col("first"), F.col("last")) / F.col("days")).cast("double")).alias("missed_visitors"),
    )
    sales = lines.groupBy("plant", "calday").agg(
        F.countDistinct("billnum").alias("bills_count"), F.coalesce(F.sum("rpa_sat"), F.lit(0)).cast(MONEY_SUM).alias("gross_revenue")
    )
    counted = traffic.select("plant", F.col("traffic_date").alias("calday"), F.col("quantity").alias("traffic"))
    visitors = F.coalesce("traffic", F.lit(0)).cast("bigint")
    conversion = lambda divisor: F.when(divisor > 0, F.lit(100.0) * F.col("bills_count") / divisor)
    return sales.join(silent, ["plant", "calday"]).join(counted, ["plant", "calday"], "left").select(
        "plant",
        "calday",
        "bills_count",
        "gross_revenue",
        "silent_counters",
        "silent_hours",
        visitors.alias("traffic"),
        "missed_visitors",
        conversion(visitors).alias("counted_conversion_pct"),
        conversion(visitors + F.col("missed_visitors")).alias("corrected_conversion_pct"),
    )


def _median(values: str | Column) -> Column:
    """Median of an array of decimals, the mean of the middle two if their number is even."""
    ordered = F.sort_array(values)
    count = F.size(values)
    middle = lambda place: F.get(ordered, F.floor(place / 2).cast("int")).cast(_MEDIAN)
    return ((middle(count - 1) + middle(count)) * F.lit("0.5").cast("decimal(2,1)")).cast(_MEDIAN)


def revenue_anomalies(lines: DataFrame, stores: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Store days in [start, end) whose revenue is far from the store's usual one on that weekday.

    Usual revenue is the median of the weekday, and a day is odd if it is off by more than
    ODD_SPREADS times the median distance from it; single odd days move neither. Days without sales between a
    store's first and last count as 0. A store has one list of days for each weekday, whose length
    follows from the range and not from its sales.
    """
    revenue = (
        lines.filter((F.col("calday") >= F.lit(start)) & (F.col("calday") < F.lit(end)))
        .join(stores.select("plant"), "plant", "left_semi")
        .groupBy("plant", F.col("calday").alias("sales_date"))
        .agg(F.coalesce(F.sum("rpa_sat"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    )
    days = revenue.groupBy("plant").agg(F.explode(F.sequence(F.min("sales_date"), F.max("sales_date"))).alias("sales_date"))
    filled = days.join(revenue, ["plant", "sales_date"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM))
    weekdays = filled.groupBy("plant", F.dayofweek("sales_date").alias("weekday")).agg(F.collect_list(F.struct("sales_date", "revenue")).alias("days"))
    usual = weekdays.withColumn("usual_revenue", _median(F.col("days.revenue")))
    spread = usual.withColumn("spread", _median(F.transform("days.revenue", lambda x: F.abs(x - F.col("usual_revenue")).cast(_MEDIAN))))
    judged = spread.select("plant", F.inline("days"), "usual_revenue", "spread")
    return judged.filter(F.abs(F.col("revenue") - F.col("usual_revenue")) > ODD_SPREADS * F.col("spread"))
