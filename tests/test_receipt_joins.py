"""Stored receipt tables are small on disk and large in memory, so joins must not broadcast them."""

from __future__ import annotations

import re

import pytest

from tillwise.model import MODEL_SCHEMAS, MODEL_TABLES
from tillwise.operators import mart, quality


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("stored")
    for name in MODEL_TABLES:
        spark.createDataFrame([], MODEL_SCHEMAS[name]).write.parquet(f"{folder}/{name}")
    return {name: spark.read.schema(MODEL_SCHEMAS[name]).parquet(f"{folder}/{name}") for name in MODEL_TABLES}


def joins_on_receipts(df) -> set[str]:
    """Kinds of the joins whose first key is a receipt number."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return set(re.findall(r"(\w+Join) \[billnum#", plan))


def test_constraint_report_merges_receipts(stored):
    assert joins_on_receipts(quality.constraint_report(stored)) == {"SortMergeJoin"}


def test_mart_of_stored_tables_merges_receipts(stored):
    assert joins_on_receipts(mart.bill_lines(stored["bills_head"], stored["bills_item"])) == {"SortMergeJoin"}
