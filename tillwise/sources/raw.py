"""Reading the raw landing tables.

Every raw table is read with its declared schema, so columns bind by name and a file whose
column has another type fails the read instead of being silently reinterpreted. Reads are lazy:
Catalyst prunes unused columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.model import RAW_SCHEMAS


def raw_table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table from ``source_dir/<table>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_table_path(source_dir, table))


@dataclass(frozen=True)
class RawSources:
    """The six raw tables of one landing folder, as lazy DataFrames."""

    stores: DataFrame
    promo_types: DataFrame
    promos: DataFrame
    receipt_lines: DataFrame
    traffic_intervals: DataFrame
    coupons: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "RawSources":
        return cls(**{name: read_raw(spark, source_dir, name) for name in RAW_SCHEMAS})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
