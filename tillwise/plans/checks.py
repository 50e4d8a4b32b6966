"""Constraint and mart-check reports over a landing folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.model import MODEL_SCHEMAS, MODEL_TABLES
from tillwise.operators import mart as M
from tillwise.operators import quality as Q
from tillwise.operators.normalize import receipt_parts
from tillwise.sources.raw import RawSources


def _model(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    raw = RawSources.read(spark, source_dir)
    model = M.ModelTables.from_raw(raw, receipt_parts(raw.receipt_lines))
    return {t: model.table(t).select(*MODEL_SCHEMAS[t].fieldNames()) for t in MODEL_TABLES}


def _mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.store_performance_from_raw(RawSources.read(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of each of the 24 model columns."""
    return Q.check_not_null(_model(spark, source_dir))


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated business keys per model table."""
    return Q.check_primary_keys(_model(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows per declared reference."""
    return Q.check_foreign_keys(_model(spark, source_dir))


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each value rule."""
    return Q.check_domains(_model(spark, source_dir))


def check_mart_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated and null store keys of the mart."""
    return Q.check_mart_grain(_mart(spark, source_dir))


def check_negative_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows with a negative total."""
    return Q.check_negative_measures(_mart(spark, source_dir))


def check_rate_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows with a rate outside 0..100."""
    return Q.check_rate_ranges(_mart(spark, source_dir))


def reconcile_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart revenue against item revenue."""
    model = M.ModelTables.from_raw(RawSources.read(spark, source_dir))
    return Q.reconcile_revenue(M.store_performance_from_model(model), model.bills_item)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four mart checks in gate order."""
    model = M.ModelTables.from_raw(RawSources.read(spark, source_dir))
    return Q.quality_gate(M.store_performance_from_model(model), model.bills_item)
