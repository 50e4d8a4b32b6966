"""Physical-plan properties the jobs are built for."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tillwise.plans import mart, reports
from tillwise.sources.raw import RawSources
from tillwise.sources.warehouse import Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_has_no_python_and_prunes_columns(spark, small_dir):
    plan = plan_text(mart.store_performance(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The receipt-line scans read only the columns the mart needs, never the landing time.
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "receipt_lines" in line]
    assert scans and all("loaded_at" not in s for s in scans)


def test_filters_reach_the_scan(spark, small_dir):
    lines = RawSources.read(spark, small_dir).receipt_lines.filter(F.col("plant") == "M00001").select("billnum")
    plan = plan_text(lines)
    assert "PushedFilters: [IsNotNull(plant), EqualTo(plant,M00001)]" in plan
    assert "ReadSchema: struct<billnum:string,plant:string>" in plan


def test_reports_plans_have_no_python(spark, small_dir):
    for job in (reports.store_monthly_performance, reports.top_materials_per_store, reports.bill_amount_median):
        plan = plan_text(job(spark, small_dir))
        assert "EvalPython" not in plan


def test_month_partitions_are_pruned(spark):
    root = tempfile.mkdtemp(prefix="tillwise-months-")
    rows = [(f"B{i}", "T1", dt.date(2024, 1 + i % 6, 1 + i % 27)) for i in range(120)]
    df = spark.createDataFrame(rows, "billnum string, plant string, calday date").withColumn(
        "month", F.trunc("calday", "month")
    )
    target = os.path.join(root, "heads")
    Warehouse.of(spark, root=root).write_once(df, target, partition_by=("month",))
    [written] = [os.path.join(target, d) for d in os.listdir(target) if d.startswith("attempt-")]
    one_month = spark.read.parquet(written).filter(F.col("month") == F.lit(dt.date(2024, 3, 1)))
    plan = plan_text(one_month)
    assert "PartitionFilters: [isnotnull(month" in plan
    assert one_month.count() == 20
