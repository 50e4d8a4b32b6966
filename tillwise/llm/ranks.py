"""Numbering rows, of a whole table or within a few large groups, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.warehouse import Warehouse, new_run_id

SLICES = 512


def with_row_numbers(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a number of its own for each row in ``name``, unique but not gapless.

    The table is written with its numbers, so every later read of a row finds the same number.
    """
    path = Warehouse.of(rows.sparkSession).path("numbered-rows", new_run_id())
    rows.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def number_within(rows: DataFrame, group: str, order: str, name: str, slices: int = SLICES, size: str | None = None) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each value of ``group``.

    Rows of a group are dealt to ``slices`` slices by a hash of ``order`` and numbered there; the
    sizes of the slices before it, a table of groups x slices rows, shift each slice's numbers.
    ``order`` must be unique for the numbers to be the same on every run. With ``size``, a column
    of whole numbers, a row takes that many numbers and gets the first of them.
    """
    taken = F.lit(1) if size is None else F.col(size)
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(order), F.lit(slices)).cast("int"))
    sizes = dealt.groupBy(group, "_slice").agg(F.sum(taken).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(group, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"))
    before = Window.partitionBy(group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = F.sum(taken).over(before) - taken
    joined = dealt.withColumn("_inside", inside).join(F.broadcast(shifts), [group, "_slice"])
    return joined.withColumn(name, (F.col("_inside") + F.col("_shift")).cast("long")).drop("_slice", "_inside", "_shift")
