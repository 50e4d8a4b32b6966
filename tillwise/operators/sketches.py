"""Quantiles, distinct counts, heavy hitters and samples.

The exact median uses a mergeable quantile sketch only to bracket the answer: Spark's
``percentile_approx`` (partial-aggregated, one small sketch per store) gives two values whose
ranks surely enclose the middle rank, the values between them are counted per distinct value,
and the exact middle value is read off their running counts. No store's receipts are ever
gathered into one task, and a value repeated by millions of receipts is one counted row. Should
the sketch miss its rank guarantee for some store, that store alone is recomputed by sorting.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.warehouse import materialize

# Rank accuracy of the bracketing sketch: ranks are off by at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
BRACKET = 3.0 / SKETCH_ACCURACY

# 2**12 registers: a distinct count is off by 1.6 % in the standard case, by 5 % hardly ever.
DISTINCT_SKETCH_BITS = 12


def _middle_ranks(n: F.Column) -> tuple[F.Column, F.Column]:
    """1-based ranks of the lower and upper middle values of n sorted values."""
    low = F.floor((n + 1) / 2).cast("bigint")
    high = F.floor(n / 2 + 1).cast("bigint")
    return low, high


KEYS = ["_key_null", "_key"]


def _value_at_rank(ranked: DataFrame, rank_col: str) -> DataFrame:
    """From running counts per value, the value whose run covers rank ``rank_col``."""
    hit = (F.col("below") + F.col("cum_before") < F.col(rank_col)) & (F.col("below") + F.col("cum") >= F.col(rank_col))
    return ranked.filter(hit).select(*KEYS, F.col("value").alias(rank_col + "_value"))


def exact_median(values: DataFrame, group: str, value: str, scale: int = 3) -> DataFrame:
    """Exact median of ``value`` per string column ``group`` (a null group is a group of its own).

    The median is the mean of the two middle values for an even count. Returns
    (group, n, median) with median as decimal(18, scale); null values are ignored and groups
    without values are left out. Joins use a null-safe two-column key (null flag, value).
    """
    data = values.select(
        F.col(group).isNull().alias("_key_null"),
        F.coalesce(F.col(group), F.lit("")).alias("_key"),
        F.col(value).alias("value"),
    ).filter(F.col("value").isNotNull())
    bounds = data.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [max(0.0, 0.5 - BRACKET), min(1.0, 0.5 + BRACKET)], SKETCH_ACCURACY).alias("b"),
    )
    low_rank, high_rank = _middle_ranks(F.col("n"))
    bounds = bounds.select(
        *KEYS, "n", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"), low_rank.alias("k1"), high_rank.alias("k2")
    )
    tagged = data.join(bounds, KEYS)
    below = tagged.groupBy(*KEYS).agg(F.count(F.when(F.col("value") < F.col("lo"), 1)).alias("below"))
    window_counts = (
        tagged.filter((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
        .groupBy(*KEYS, "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    running = Window.partitionBy(*KEYS).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        window_counts.withColumn("cum", F.sum("count").over(running))
        .withColumn("cum_before", F.col("cum") - F.col("count"))
        .join(below, KEYS)
        .join(bounds.select(*KEYS, "k1", "k2"), KEYS)
    )
    found = (
        bounds.select(*KEYS, "n")
        .join(_value_at_rank(ranked, "k1"), KEYS, "left")
        .join(_value_at_rank(ranked, "k2"), KEYS, "left")
    )
    bracketed = found.filter(F.col("k1_value").isNotNull() & F.col("k2_value").isNotNull()).select(
        *KEYS, "n", ((F.col("k1_value") + F.col("k2_value")) / 2).cast(f"decimal(18,{scale})").alias("median")
    )
    missed = found.filter(F.col("k1_value").isNull() | F.col("k2_value").isNull()).select(*KEYS)
    result = bracketed.unionByName(_sorted_median(data.join(missed, KEYS, "left_semi"), scale))
    restored = F.when(F.col("_key_null"), F.lit(None).cast("string")).otherwise(F.col("_key"))
    return result.select(restored.alias(group), "n", "median")


def _sorted_median(data: DataFrame, scale: int) -> DataFrame:
    """Exact median by full ranking; used only for groups the sketch failed to bracket."""
    order = Window.partitionBy(*KEYS).orderBy("value")
    counted = data.withColumn("pos", F.row_number().over(order)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*KEYS))
    )
    low_rank, high_rank = _middle_ranks(F.col("n"))
    middle = counted.filter((F.col("pos") == low_rank) | (F.col("pos") == high_rank))
    return middle.groupBy(*KEYS).agg(
        F.max("n").alias("n"), F.avg("value").cast(f"decimal(18,{scale})").alias("median")
    )


def approx_quantiles(values: DataFrame, group: str, value: str, quantiles: list[float], accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per group: exact count and approximate quantiles (each an actual value of the group)."""
    data = values.filter(F.col(value).isNotNull())
    return data.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, quantiles, accuracy).alias("q")
    )


def approx_distinct(values: DataFrame, group: str, value: str, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``value`` per group (deterministic for equal input)."""
    return values.groupBy(group).agg(F.approx_count_distinct(value, relative_sd).cast("double").alias("estimate"))


def top_counts(values: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent keys with their counts, ties broken by key in byte order.

    Counting is a partial-aggregated group-by, so a key on a third of all rows is combined
    map-side; the top ``k`` is Spark's distributed take-ordered.
    """
    counts = values.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col(key).asc()).limit(k)
    ranking = Window.orderBy(F.col("count").desc(), F.col(key).asc())
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"), key, "count")


def daily_distinct_sketches(rows: DataFrame, group: str, day: str, value: str) -> DataFrame:
    """A sketch of the distinct ``value`` of every ``group`` and day: (group, ``day``, ``sketch``).

    Distinct counts of days cannot be added up, as a value may occur on several; their sketches can
    be merged. Rows without a day belong to no period and are left out, null values are not counted.
    """
    dated = rows.filter(F.col(day).isNotNull())
    return dated.groupBy(group, F.col(day).alias("day")).agg(F.hll_sketch_agg(value, DISTINCT_SKETCH_BITS).alias("sketch"))


def distinct_between(sketches: DataFrame, group: str, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct values of every group from ``first`` to ``last``, both included: (group, ``estimate``)."""
    merged = sketches.filter(F.col("day").between(F.lit(first), F.lit(last))).groupBy(group)
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))


def distinct_by_calendar(sketches: DataFrame, group: str) -> DataFrame:
    """Estimated distinct values of every group in each month, quarter and year with rows.

    (group, ``period``, ``first_day``, ``estimate``). Months are merged from days, quarters from
    months and years from quarters, so each day's sketch is read once.
    """
    merge = F.hll_union_agg("sketch").alias("sketch")
    found, finer = [], sketches.withColumnRenamed("day", "first_day")
    for period in ("month", "quarter", "year"):
        finer = finer.groupBy(group, F.trunc("first_day", period).alias("first_day")).agg(merge)
        found.append(finer.select(group, F.lit(period).alias("period"), "first_day", F.hll_sketch_estimate("sketch").alias("estimate")))
    return reduce(DataFrame.union, found)


def sample_groups(rows: DataFrame, keys: list[str], fraction: float, seed: int) -> DataFrame:
    """Rows of a seeded Bernoulli sample of whole groups: each group kept with ``fraction``.

    The draw is a hash of the seed and the group key, so it is independent per group, needs no
    shuffle, never splits a group, and gives the same sample for the same seed.
    """
    resolution = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(resolution))
    return rows.filter(draw < F.lit(int(fraction * resolution)))


def descending_rank(df: DataFrame, value: str, name: str) -> DataFrame:
    """``df`` with column ``name``: 1 + the number of rows with a strictly greater ``value``.

    Equal values share a rank and the next rank is skipped (competition ranking); a null value
    ranks after all others. Rows are first reduced to distinct values with their counts, so a value
    shared by very many rows is one row. The values are dealt to value ranges, highest first; a
    value's rank is the rows in the ranges above it plus the rows above it in its own range.
    """
    v = F.col(value)
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(v.alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    order = F.col("_value").desc_nulls_last()
    dealt = materialize(counts.repartitionByRange(ranges, order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = dealt.groupBy("_range").agg(F.sum("_rows").alias("_rows")).select("_range", F.sum("_rows").over(earlier).alias("_above"))
    greater = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = dealt.select("_value", "_range", F.sum("_rows").over(greater).alias("_inside"))
    rank = F.coalesce("_above", F.lit(0)) + F.coalesce("_inside", F.lit(0)) + 1
    ranks = inside.join(offsets, "_range").select("_value", rank.cast("int").alias(name))
    return df.join(ranks, v.eqNullSafe(F.col("_value"))).drop("_value")
