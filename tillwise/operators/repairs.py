"""Proposing the master key that a mistyped or reformatted key was meant to be."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.sources.raw import RawSources

# Child table and column, master table and column.
KEY_REFERENCES = (
    ("promos", "type_id", "promo_types", "type_id"),
    ("receipt_lines", "plant", "stores", "plant"),
    ("traffic_intervals", "plant", "stores", "plant"),
    ("coupons", "plant", "stores", "plant"),
    ("coupons", "billnum", "receipt_lines", "billnum"),
)


def bare_key(key: Column) -> Column:
    """A key without what exports tend to change: outer blanks, case (a-z) and leading zeros."""
    return F.ltrim(F.translate(F.trim(key), ascii_lowercase, ascii_uppercase), F.lit("0"))


def key_repairs(raw: RawSources) -> DataFrame:
    """Every key that equals no master key, with the one master key that it resembles.

    ``row_count`` is the number of rows holding the key and ``candidates`` the number of master keys
    with the same bare form; ``proposed_key`` is null unless there is exactly one. Keys are counted
    before they are joined, so a frequent key is one row there.
    """
    frames = []
    for table, column, master_table, master_column in KEY_REFERENCES:
        found = raw.table(table).groupBy(F.col(column).alias("found_key")).agg(F.count(F.lit(1)).alias("row_count"))
        masters = raw.table(master_table).select(F.col(master_column).alias("found_key")).distinct()
        lost = found.filter("found_key is not null").join(masters, "found_key", "left_anti")
        similar = masters.groupBy(bare_key(F.col("found_key")).alias("bare")).agg(
            F.count("found_key").alias("candidates"), F.min("found_key").alias("only_key")
        )
        frames.append(
            lost.withColumn("bare", bare_key(F.col("found_key")))
            .join(similar, "bare", "left")
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "found_key",
                "row_count",
                F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                F.when(F.col("candidates") == 1, F.col("only_key")).alias("proposed_key"),
            )
        )
    return reduce(DataFrame.unionByName, frames)
