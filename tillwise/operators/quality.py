"""Constraint and data-quality checks.

Parquet tables enforce no keys, references or value rules, so each declared constraint of
:mod:`tillwise.model` becomes a check that counts its violations. Every check is an aggregation
that returns a handful of rows; only those counts ever reach the driver. Checks never assume the
constraints they test: nulls, repeats and unknown codes are all expected input.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.model import (
    DOMAIN_RULES,
    MODEL_SCHEMAS,
    MODEL_TABLES,
    PRIMARY_KEYS,
    RECEIPT_TABLES,
    REFERENCES,
    DomainRule,
    Reference,
)

# The mart checks, in the order a gate applies them.
GATE_CHECKS = (
    "duplicate mart grain",
    "negative measures",
    "invalid rates",
    "revenue reconciliation",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _count_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, 1).otherwise(0)), F.lit(0)).cast("bigint")


def null_counts(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """Nulls per column of one table, counted in a single pass: (table_name, column_name, null_rows)."""
    counts = df.agg(*[_count_where(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(
        f"'{table}' as table_name", f"stack({len(columns)}, {pairs}) as (column_name, null_rows)"
    )


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count for every declared column of every model table, zero counts included."""
    return _union(
        [null_counts(tables[t], t, tuple(MODEL_SCHEMAS[t].fieldNames())) for t in MODEL_TABLES]
    )


def rows_with_nulls(df: DataFrame, columns: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def duplicate_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values (with no null part) held by two or more rows, with their row counts."""
    complete = df.dropna(subset=list(key))
    return complete.groupBy(*key).count().filter(F.col("count") > 1)


def check_primary_key(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """One row: how many key values repeat, and how many rows hold them."""
    dups = duplicate_keys(df, key)
    return dups.agg(
        F.count(F.lit(1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(key)).alias("key_columns"),
        "duplicate_keys",
        "duplicate_rows",
    )


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([check_primary_key(tables[t], t, PRIMARY_KEYS[t]) for t in MODEL_TABLES])


def parent_keys(parent: DataFrame, ref: Reference) -> DataFrame:
    """The referenced columns of ``parent`` under the child's names, never broadcast if receipts have them."""
    keys = parent.select(*[F.col(p).alias(c) for c, p in zip(ref.child_columns, ref.parent_columns, strict=True)])
    return keys.hint("merge") if ref.parent in RECEIPT_TABLES else keys


def orphans(child: DataFrame, parent: DataFrame, ref: Reference) -> DataFrame:
    """Child rows whose complete reference matches no parent key (an anti join against the
    distinct parent keys, reduced map-side before the shuffle)."""
    columns = list(ref.child_columns)
    return child.dropna(subset=columns).join(parent_keys(parent, ref).distinct(), columns, "left_anti")


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan rows per declared reference, repeats included."""
    frames = []
    for ref in REFERENCES:
        lost = orphans(tables[ref.child], tables[ref.parent], ref)
        frames.append(
            lost.agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows")).select(
                F.lit(ref.child).alias("child_table"),
                F.lit(",".join(ref.child_columns)).alias("child_columns"),
                F.lit(ref.parent).alias("parent_table"),
                "orphan_rows",
            )
        )
    return _union(frames)


def breaks_rule(rule: DomainRule) -> Column:
    """True where a non-null value breaks the rule; nulls pass."""
    value = F.col(rule.column)
    ok = {">=": value >= rule.bound, ">": value > rule.bound}[rule.op]
    return value.isNotNull() & ~ok


def check_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking each value rule, repeats included."""
    frames = [
        tables[r.table]
        .agg(_count_where(breaks_rule(r)).alias("failing_rows"))
        .select(
            F.lit(r.table).alias("table_name"),
            F.lit(r.column).alias("column_name"),
            F.lit(r.text).alias("rule"),
            "failing_rows",
        )
        for r in DOMAIN_RULES
    ]
    return _union(frames)


def constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per model table: rows, rows with any null, repeated keys, orphan rows, rule breaches.

    A row that fails several references or rules counts once per table in each column. Each
    table is aggregated once by its business key (partial counts per key, combined map-side),
    and a second, global aggregation turns those into the five counts.
    """
    frames = []
    for t in MODEL_TABLES:
        df = tables[t]
        cols = tuple(MODEL_SCHEMAS[t].fieldNames())
        key = PRIMARY_KEYS[t]
        refs = [r for r in REFERENCES if r.child == t]
        rules = [r for r in DOMAIN_RULES if r.table == t]
        flagged = df
        for i, ref in enumerate(refs):
            parent = parent_keys(tables[ref.parent], ref).distinct().withColumn(f"_found{i}", F.lit(True))
            flagged = flagged.join(parent, list(ref.child_columns), "left")
        orphan = F.lit(False)
        for i, ref in enumerate(refs):
            complete = ~rows_with_nulls(flagged, ref.child_columns)
            orphan = orphan | (complete & F.col(f"_found{i}").isNull())
        domain = reduce(lambda a, b: a | b, [breaks_rule(r) for r in rules], F.lit(False))
        per_key = flagged.groupBy(*key).agg(
            F.count(F.lit(1)).alias("n"),
            _count_where(rows_with_nulls(flagged, cols)).alias("nulls"),
            _count_where(orphan).alias("orphans"),
            _count_where(domain).alias("breaches"),
        )
        complete_key = ~rows_with_nulls(per_key, key)
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_rows"),
                _count_where(complete_key & (F.col("n") > 1)).alias("duplicate_keys"),
                F.coalesce(F.sum("orphans"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.coalesce(F.sum("breaches"), F.lit(0)).cast("bigint").alias("domain_rows"),
            ).select(
                F.lit(t).alias("table_name"),
                "row_count",
                "null_rows",
                "duplicate_keys",
                "orphan_rows",
                "domain_rows",
            )
        )
    return _union(frames)


def _combine_one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Place the columns of two one-row frames side by side without a cross join."""
    l_cols, r_cols = left.columns, right.columns
    tagged = left.select(
        *[F.col(c) for c in l_cols], *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in r_cols]
    ).unionByName(
        right.select(
            *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in l_cols], *[F.col(c) for c in r_cols]
        )
    )
    return tagged.agg(*[F.max(c).alias(c) for c in l_cols + r_cols])


# Mart checks ---------------------------------------------------------------------------------


def check_mart_grain(mart: DataFrame) -> DataFrame:
    """One row: plant values on two or more rows, and rows with a null plant."""
    per_plant = mart.groupBy("plant").count()
    return per_plant.agg(
        _count_where(F.col("plant").isNotNull() & (F.col("count") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("plant").isNull(), F.col("count"))), F.lit(0))
        .cast("bigint")
        .alias("null_keys"),
    )


def check_negative_measures(mart: DataFrame) -> DataFrame:
    """Mart rows with negative revenue, discount, units or visitors."""
    negative = (
        (F.col("gross_revenue") < 0)
        | (F.col("discount") < 0)
        | (F.col("sold_quantity") < 0)
        | (F.col("traffic") < 0)
    )
    return mart.filter(negative).select("plant", "gross_revenue", "discount", "sold_quantity", "traffic")


def check_rate_ranges(mart: DataFrame) -> DataFrame:
    """Mart rows whose rounded promotion share or conversion rate lies outside 0..100."""
    out = ~F.col("promo_rate_pct").between(0, 100) | ~F.col("conversion_rate_pct").between(0, 100)
    return mart.filter(out).select("plant", "promo_rate_pct", "conversion_rate_pct")


def reconcile_revenue(mart: DataFrame, bills_item: DataFrame) -> DataFrame:
    """One row comparing total mart revenue with total item revenue; failures is 1 if they differ."""
    totals = mart.select(F.col("gross_revenue").cast("decimal(28,2)").alias("v"), F.lit(1).alias("side")).unionByName(
        bills_item.select(F.col("rpa_sat").cast("decimal(28,2)").alias("v"), F.lit(2).alias("side"))
    )
    summed = totals.agg(
        F.coalesce(F.sum(F.when(F.col("side") == 1, F.col("v"))), F.lit(0)).cast("decimal(28,2)").alias("mart_revenue"),
        F.coalesce(F.sum(F.when(F.col("side") == 2, F.col("v"))), F.lit(0)).cast("decimal(28,2)").alias("source_revenue"),
    )
    return summed.withColumn(
        "failures", F.when(F.col("mart_revenue") != F.col("source_revenue"), 1).otherwise(0).cast("int")
    )


def quality_gate(mart: DataFrame, bills_item: DataFrame) -> DataFrame:
    """The four mart checks as (ordinal, check_name, failures), all computed, in gate order.

    One aggregation over the mart yields the grain, measure and rate counts and the mart's
    revenue, so the mart is computed once even when it is a lazy plan; the item revenue is a
    second one-row aggregate placed beside it without a join.
    """
    negative = (
        (F.col("gross_revenue") < 0) | (F.col("discount") < 0) | (F.col("sold_quantity") < 0) | (F.col("traffic") < 0)
    )
    bad_rate = ~F.col("promo_rate_pct").between(0, 100) | ~F.col("conversion_rate_pct").between(0, 100)
    per_plant = mart.groupBy("plant").agg(
        F.count(F.lit(1)).alias("n"),
        _count_where(negative).alias("negative"),
        _count_where(bad_rate).alias("bad_rates"),
        F.sum(F.col("gross_revenue").cast("decimal(28,2)")).alias("revenue"),
    )
    mart_side = per_plant.agg(
        (
            _count_where(F.col("plant").isNotNull() & (F.col("n") > 1))
            + F.coalesce(F.sum(F.when(F.col("plant").isNull(), F.col("n"))), F.lit(0))
        ).cast("bigint").alias("grain"),
        F.coalesce(F.sum("negative"), F.lit(0)).cast("bigint").alias("negative"),
        F.coalesce(F.sum("bad_rates"), F.lit(0)).cast("bigint").alias("rates"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("mart_revenue"),
    )
    item_side = bills_item.agg(
        F.coalesce(F.sum(F.col("rpa_sat").cast("decimal(28,2)")), F.lit(0)).cast("decimal(28,2)").alias("source_revenue")
    )
    both = _combine_one_row(mart_side, item_side)
    revenue = F.when(F.col("mart_revenue") != F.col("source_revenue"), 1).otherwise(0).cast("bigint")
    checks = F.array(
        *[
            F.struct(F.lit(i + 1).cast("int").alias("ordinal"), F.lit(name).alias("check_name"), value.alias("failures"))
            for i, (name, value) in enumerate(
                zip(GATE_CHECKS, (F.col("grain"), F.col("negative"), F.col("rates"), revenue))
            )
        ]
    )
    return both.select(F.explode(checks).alias("c")).select("c.*")


def first_failure(gate_rows: list) -> tuple[str, int] | None:
    """The first (check_name, failures) with failures above 0, in ordinal order, if any."""
    for row in sorted(gate_rows, key=lambda r: r["ordinal"]):
        if row["failures"] > 0:
            return row["check_name"], row["failures"]
    return None


# Line quarantine -----------------------------------------------------------------------------

LINE_REASONS = ("null", "unknown store", "negative revenue", "non-positive quantity")


def quarantine_reason(known_store: Column) -> Column:
    """The first model constraint a receipt line breaks, or null for a loadable line."""
    required = ["plant", "calday", "material", "rpa_sat", "qty"]
    return (
        F.when(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required]), LINE_REASONS[0])
        .when(~known_store, LINE_REASONS[1])
        .when(F.col("rpa_sat") < 0, LINE_REASONS[2])
        .when(F.col("qty") <= 0, LINE_REASONS[3])
    )


def split_lines(clean_lines: DataFrame, stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines, invalid lines with their reason) of copy-free receipt lines.

    The store list is a small dimension: a left join with a found-flag keeps every line once.
    """
    known = stores.select("plant").distinct().withColumn("_known", F.lit(True))
    flagged = clean_lines.join(known, "plant", "left").withColumn(
        "reason", quarantine_reason(F.col("_known").isNotNull())
    )
    columns = list(clean_lines.columns)
    valid = flagged.filter(F.col("reason").isNull()).select(*columns)
    invalid = flagged.filter(F.col("reason").isNotNull()).select(*columns, "reason")
    return valid, invalid
