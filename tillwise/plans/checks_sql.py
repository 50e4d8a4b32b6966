"""Reference SQL for the constraint and mart checks (DuckDB, over the raw tables)."""

from __future__ import annotations

from tillwise.model import DOMAIN_RULES, MODEL_SCHEMAS, MODEL_TABLES, PRIMARY_KEYS, REFERENCES
from tillwise.plans.mart_sql import CTES, MART_CTES, MART_SELECT

MODEL_CTES = ("clean_lines", "bills_head", "bills_item", "traffic", "linked")

# The model coupons table is the linked coupons without their landing time.
_MODEL_SOURCE = {
    "stores": "stores",
    "promo_types": "promo_types",
    "promos": "promos",
    "bills_head": "bills_head",
    "bills_item": "bills_item",
    "traffic": "traffic",
    "coupons": "linked",
}


def _with(final: str, *names: str, extra: dict[str, str] | None = None) -> str:
    parts = [f"{n} as ({CTES[n]}\n)" for n in names]
    parts += [f"{n} as ({body}\n)" for n, body in (extra or {}).items()]
    return "with " + ",\n".join(parts) + "\n" + final


_MART_CTE = {"mart": MART_SELECT.replace("order by plant", "")}

CHECK_NOT_NULL_SQL = _with(
    "\nunion all\n".join(
        f"select '{t}' as table_name, '{c}' as column_name, cast(count(*) filter (where {c} is null) as bigint) as null_rows from {_MODEL_SOURCE[t]}"
        for t in MODEL_TABLES
        for c in MODEL_SCHEMAS[t].fieldNames()
    ),
    *MODEL_CTES,
)

CHECK_PRIMARY_KEYS_SQL = _with(
    "\nunion all\n".join(
        f"""select '{t}' as table_name, '{",".join(k)}' as key_columns,
                   cast(count(*) as bigint) as duplicate_keys, cast(coalesce(sum(n), 0) as bigint) as duplicate_rows
            from (select {", ".join(k)}, count(*) as n from {_MODEL_SOURCE[t]}
                  where {" and ".join(f"{c} is not null" for c in k)}
                  group by {", ".join(k)} having count(*) > 1)"""
        for t in MODEL_TABLES
        for k in [PRIMARY_KEYS[t]]
    ),
    *MODEL_CTES,
)

CHECK_FOREIGN_KEYS_SQL = _with(
    "\nunion all\n".join(
        f"""select '{r.child}' as child_table, '{",".join(r.child_columns)}' as child_columns,
                   '{r.parent}' as parent_table, cast(count(*) as bigint) as orphan_rows
            from {_MODEL_SOURCE[r.child]} c
            where {" and ".join(f"c.{col} is not null" for col in r.child_columns)}
              and not exists (select 1 from {_MODEL_SOURCE[r.parent]} p
                              where {" and ".join(f"p.{pc} = c.{cc}" for cc, pc in zip(r.child_columns, r.parent_columns))})"""
        for r in REFERENCES
    ),
    *MODEL_CTES,
)

CHECK_DOMAINS_SQL = _with(
    "\nunion all\n".join(
        f"""select '{r.table}' as table_name, '{r.column}' as column_name, '{r.text}' as rule,
                   cast(count(*) filter (where {r.column} is not null and not ({r.column} {r.op} {r.bound})) as bigint) as failing_rows
            from {_MODEL_SOURCE[r.table]}"""
        for r in DOMAIN_RULES
    ),
    *MODEL_CTES,
)

CHECK_MART_GRAIN_SQL = _with(
    """select cast(count(*) filter (where plant is not null and n > 1) as bigint) as duplicate_keys,
              cast(coalesce(sum(n) filter (where plant is null), 0) as bigint) as null_keys
       from (select plant, count(*) as n from mart group by plant)""",
    *MART_CTES,
    extra=_MART_CTE,
)

CHECK_NEGATIVE_MEASURES_SQL = _with(
    """select plant, gross_revenue, discount, sold_quantity, traffic from mart
       where gross_revenue < 0 or discount < 0 or sold_quantity < 0 or traffic < 0""",
    *MART_CTES,
    extra=_MART_CTE,
)

CHECK_RATE_RANGES_SQL = _with(
    """select plant, promo_rate_pct, conversion_rate_pct from mart
       where promo_rate_pct not between 0 and 100 or conversion_rate_pct not between 0 and 100""",
    *MART_CTES,
    extra=_MART_CTE,
)

_RECONCILE = """
    select cast(m as decimal(28,2)) as mart_revenue, cast(s as decimal(28,2)) as source_revenue,
           cast(case when m <> s then 1 else 0 end as integer) as failures
    from (select (select coalesce(sum(gross_revenue), 0) from mart) as m,
                 (select coalesce(sum(rpa_sat), 0) from bills_item) as s)"""

RECONCILE_REVENUE_SQL = _with(_RECONCILE, *MART_CTES, extra=_MART_CTE)

QUALITY_GATE_SQL = _with(
    """select 1 as ordinal, 'duplicate mart grain' as check_name,
              cast((select count(*) from (select plant from mart where plant is not null group by plant having count(*) > 1))
                   + (select count(*) from mart where plant is null) as bigint) as failures
       union all
       select 2, 'negative measures', cast(count(*) as bigint) from mart
       where gross_revenue < 0 or discount < 0 or sold_quantity < 0 or traffic < 0
       union all
       select 3, 'invalid rates', cast(count(*) as bigint) from mart
       where promo_rate_pct not between 0 and 100 or conversion_rate_pct not between 0 and 100
       union all
       select 4, 'revenue reconciliation', cast(failures as bigint) from reconciled""",
    *MART_CTES,
    extra={**_MART_CTE, "reconciled": _RECONCILE},
)


def _any(conds: list[str]) -> str:
    return " or ".join(conds) if conds else "false"


def _load_row(t: str) -> str:
    cols = MODEL_SCHEMAS[t].fieldNames()
    refs = [r for r in REFERENCES if r.child == t]
    orphan = _any(
        [
            "(" + " and ".join(f"c.{col} is not null" for col in r.child_columns)
            + f" and not exists (select 1 from {_MODEL_SOURCE[r.parent]} p where "
            + " and ".join(f"p.{pc} = c.{cc}" for cc, pc in zip(r.child_columns, r.parent_columns))
            + "))"
            for r in refs
        ]
    )
    domain = _any(
        [f"(c.{r.column} is not null and not (c.{r.column} {r.op} {r.bound}))" for r in DOMAIN_RULES if r.table == t]
    )
    key = PRIMARY_KEYS[t]
    return f"""select '{t}' as table_name, cast(count(*) as bigint) as row_count,
                   cast(count(*) filter (where {_any([f"c.{c} is null" for c in cols])}) as bigint) as null_rows,
                   (select cast(count(*) as bigint) from (select {", ".join(key)} from {_MODEL_SOURCE[t]}
                        where {" and ".join(f"{c} is not null" for c in key)}
                        group by {", ".join(key)} having count(*) > 1)) as duplicate_keys,
                   cast(count(*) filter (where {orphan}) as bigint) as orphan_rows,
                   cast(count(*) filter (where {domain}) as bigint) as domain_rows
            from {_MODEL_SOURCE[t]} c"""


RELOAD_SOURCES_SQL = _with("\nunion all\n".join(_load_row(t) for t in MODEL_TABLES), *MODEL_CTES)

SOURCE_ROW_COUNTS_SQL = _with(
    "\nunion all\n".join(
        [f"select '{t}' as table_name, cast(count(*) as bigint) as row_count from {_MODEL_SOURCE[t]}" for t in MODEL_TABLES]
        + ["select 'mart' as table_name, cast(count(*) as bigint) as row_count from mart"]
    ),
    *MART_CTES,
    extra=_MART_CTE,
)


_LOAD_ROWS = "\nunion all\n".join(
    f"select 'load' as stage, '{label}:' || table_name as check_name, {column} as failures from load_report"
    for column, label in (
        ("null_rows", "not_null"),
        ("duplicate_keys", "primary_key"),
        ("orphan_rows", "foreign_key"),
        ("domain_rows", "domain"),
    )
)

_GATE_SELECT = QUALITY_GATE_SQL[QUALITY_GATE_SQL.index("select 1 as ordinal"):]

# A refresh reports its load rows, and the gate rows only when every load count is 0.
FULL_REFRESH_SQL = _with(
    """select stage, check_name, failures from load_rows
       union all
       select 'mart', check_name, failures from gate
       where (select max(failures) from load_rows) = 0""",
    *MART_CTES,
    extra={
        **_MART_CTE,
        "reconciled": _RECONCILE,
        "load_report": "\nunion all\n".join(_load_row(t) for t in MODEL_TABLES),
        "load_rows": _LOAD_ROWS,
        "gate": _GATE_SELECT,
    },
)

WRITE_BUCKETED_FACTS_SQL = _with(
    "\nunion all\n".join(
        f"select '{t}' as table_name, cast(count(*) as bigint) as row_count from {_MODEL_SOURCE[t]}"
        for t in ("bills_head", "bills_item", "coupons", "traffic")
    ),
    *MODEL_CTES,
)
