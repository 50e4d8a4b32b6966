"""Reference SQL for the store-mart queries, used by the tests as an independent check.

Each constant is one DuckDB query over the raw tables registered as views under their own names
(stores, promo_types, promos, receipt_lines, traffic_intervals, coupons). DuckDB divides decimals
as doubles, so money and ratios are computed here in whole numbers (HUGEINT): cents, or units of
1e-12 for coupon discounts, with half-away-from-zero integer division. The queries state what each
job returns in plain SQL; they are not used to compute anything in production.
"""

from __future__ import annotations


def half_away(n: str, d: str) -> str:
    """SQL for ``n / d`` rounded half away from zero, both whole numbers, ``d`` non-zero."""
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"


def cents_to_money(cents: str, precision: int = 18) -> str:
    return f"cast(cast({cents} as decimal(38,0)) * 0.01 as decimal({precision},2))"


def ratio(n: str, d: str, precision: int = 18) -> str:
    """Cents of ``n / d`` (both whole numbers, ``n`` already multiplied for the scale), 0 if d = 0."""
    return f"case when coalesce({d}, 0) = 0 then cast(0 as decimal({precision},2)) else {cents_to_money(half_away(n, d), precision)} end"


CTES: dict[str, str] = {
    "clean_lines": """
        select billnum, posnr, plant, calday, material, rpa_sat, qty, min(loaded_at) as loaded_at
        from receipt_lines
        group by billnum, posnr, plant, calday, material, rpa_sat, qty""",
    "bills_head": """
        select distinct billnum, plant, calday from receipt_lines""",
    "bills_item": """
        select billnum, material, cast(sum(rpa_sat) as decimal(18,2)) as rpa_sat,
               cast(sum(qty) as bigint) as qty
        from clean_lines group by billnum, material""",
    "bill_lines": """
        select h.billnum, h.plant, h.calday, i.material, i.rpa_sat, i.qty
        from bills_head h join bills_item i on i.billnum = h.billnum""",
    "traffic": """
        select plant, cast(ts as date) as traffic_date, cast(sum(quantity) as bigint) as quantity
        from (select distinct plant, sensor_id, ts, quantity from traffic_intervals)
        group by plant, cast(ts as date)""",
    "linked": """
        select c.* from coupons c
        where exists (select 1 from receipt_lines r where r.billnum = c.billnum and r.material = c.material)
          and exists (select 1 from promos p where p.promo_id = c.promo_id and p.material = c.material)""",
    "coupon_matches": """
        select c.coupon_id, c.plant, c.billnum, c.material, c.promo_id, p.type_id, i.rpa_sat, i.qty,
               p.discount,
               row_number() over (
                   partition by c.coupon_id
                   order by c.billnum asc nulls last, c.material asc nulls last,
                            c.promo_id asc nulls last, c.plant asc nulls last,
                            p.type_id asc nulls last, p.discount asc nulls last) as rn
        from coupons c
        join bills_item i on i.billnum = c.billnum and i.material = c.material
        join promos p on p.promo_id = c.promo_id and p.material = c.material""",
    "priced": f"""
        select coupon_id, plant, billnum, material, promo_id, type_id, rpa_sat, qty, discount,
               case
                   when type_id = '001' then cast(discount * 100 as hugeint) * 10000000000
                   when type_id = '002' then
                       case when qty = 0 or qty is null or rpa_sat is null or discount is null then null
                            else {half_away("(cast(rpa_sat * 100 as hugeint) * cast(discount * 100 as hugeint) * 1000000)", "cast(qty as hugeint)")}
                       end
                   else cast(0 as hugeint)
               end as amount_u12
        from coupon_matches where rn = 1""",
    "sales_totals": """
        select plant, sum(rpa_sat) as gross_revenue, cast(sum(qty) as bigint) as sold_quantity,
               count(distinct billnum) as bills_count
        from bill_lines group by plant""",
    "discount_totals": """
        select plant, sum(amount_u12) as discount_u12 from priced group by plant""",
    "traffic_totals": """
        select plant, cast(sum(quantity) as bigint) as traffic from traffic group by plant""",
    "coupon_totals": """
        select plant, count(distinct coupon_id) as promo_sold from linked group by plant""",
    "spine": """
        select s.plant, s.store_name,
               cast(coalesce(g.gross_revenue, 0) * 100 as hugeint) as gross_c,
               coalesce(d.discount_u12, 0) as discount_u12,
               cast(coalesce(g.sold_quantity, 0) as hugeint) as units,
               cast(coalesce(g.bills_count, 0) as hugeint) as bills,
               cast(coalesce(t.traffic, 0) as hugeint) as visitors,
               cast(coalesce(c.promo_sold, 0) as hugeint) as coupons
        from stores s
        left join sales_totals g on g.plant = s.plant
        left join discount_totals d on d.plant = s.plant
        left join traffic_totals t on t.plant = s.plant
        left join coupon_totals c on c.plant = s.plant""",
}


def query(final: str, *ctes: str) -> str:
    """A DuckDB statement: the named CTEs (in dependency order) followed by ``final``."""
    body = ",\n".join(f"{name} as ({CTES[name]}\n)" for name in ctes)
    return f"with {body}\n{final}" if ctes else final


MART_SELECT = f"""
select plant, store_name,
       {cents_to_money("gross_c")} as gross_revenue,
       {cents_to_money(half_away("discount_u12", "cast(10000000000 as hugeint)"))} as discount,
       {cents_to_money(half_away("(gross_c * 10000000000 - discount_u12)", "cast(10000000000 as hugeint)"))} as net_revenue,
       cast(units as bigint) as sold_quantity,
       cast(bills as bigint) as bills_count,
       cast(visitors as bigint) as traffic,
       cast(coupons as bigint) as promo_sold,
       {ratio("coupons * 10000", "units", 8)} as promo_rate_pct,
       {ratio("units * 100", "bills")} as avg_items_per_bill,
       {ratio("bills * 10000", "visitors", 8)} as conversion_rate_pct,
       {ratio("gross_c", "bills")} as avg_bill_amount,
       {ratio("gross_c", "visitors")} as revenue_per_visitor
from spine
order by plant"""

MART_CTES = (
    "clean_lines",
    "bills_head",
    "bills_item",
    "bill_lines",
    "traffic",
    "linked",
    "coupon_matches",
    "priced",
    "sales_totals",
    "discount_totals",
    "traffic_totals",
    "coupon_totals",
    "spine",
)

STORE_PERFORMANCE_SQL = query(MART_SELECT, *MART_CTES)

CLEAN_RECEIPT_LINES_SQL = query("select * from clean_lines", "clean_lines")

DERIVE_BILL_HEADERS_SQL = query("select * from bills_head", "bills_head")

CONSOLIDATE_BILL_ITEMS_SQL = query("select * from bills_item", "clean_lines", "bills_item")

ROLLUP_DAILY_TRAFFIC_SQL = query("select * from traffic", "traffic")

LINK_COUPONS_SQL = query("select * from linked", "linked")

DEDUPE_COUPONS_SQL = query(
    """
    select coupon_id, plant, billnum, material, promo_id, coupon_date, loaded_at from (
        select *, row_number() over (
            partition by coupon_id
            order by billnum asc nulls last, material asc nulls last, promo_id asc nulls last,
                     plant asc nulls last, coupon_date asc nulls last, loaded_at asc nulls last) as rn
        from linked)
    where rn = 1""",
    "linked",
)

BILL_LINES_SQL = query("select * from bill_lines", "clean_lines", "bills_head", "bills_item", "bill_lines")

STORE_SALES_SQL = query(
    """
    select plant, cast(gross_revenue as decimal(18,2)) as gross_revenue, sold_quantity,
           cast(bills_count as bigint) as bills_count
    from sales_totals""",
    "clean_lines",
    "bills_head",
    "bills_item",
    "bill_lines",
    "sales_totals",
)

COUPON_DISCOUNTS_SQL = query(
    """
    select coupon_id, plant, billnum, material, promo_id, type_id, rpa_sat, qty, discount,
           cast(cast(amount_u12 as decimal(38,0)) * 0.000000000001 as decimal(28,12)) as discount_amount
    from priced""",
    "clean_lines",
    "bills_item",
    "coupon_matches",
    "priced",
)

STORE_DISCOUNTS_SQL = query(
    """
    select plant, cast(cast(discount_u12 as decimal(38,0)) * 0.000000000001 as decimal(38,12)) as discount
    from discount_totals""",
    "clean_lines",
    "bills_item",
    "coupon_matches",
    "priced",
    "discount_totals",
)

STORE_TRAFFIC_SQL = query("select * from traffic_totals", "traffic", "traffic_totals")

STORE_COUPON_COUNTS_SQL = query(
    "select plant, cast(promo_sold as bigint) as promo_sold from coupon_totals", "linked", "coupon_totals"
)


def first_rows(source: str, key: str, order: str, sound: str) -> str:
    """SQL for the first row of each key among the rows of ``source`` that pass ``sound``."""
    return f"select * from {source} where {sound} qualify row_number() over (partition by {key} order by {order}) = 1"


# The model tables without the rows that break a constraint, under the names the mart reads.
KEPT_CTES: dict[str, str] = {
    "clean_lines": CTES["clean_lines"],
    "all_heads": CTES["bills_head"],
    "all_items": CTES["bills_item"],
    "all_traffic": CTES["traffic"],
    "stores": first_rows("main.stores", "plant", "store_name", "plant is not null and store_name is not null"),
    "promo_types": first_rows("main.promo_types", "type_id", "description", "type_id is not null and description is not null"),
    "promos": first_rows(
        "main.promos",
        "promo_id, material",
        "type_id, discount",
        "promo_id is not null and material is not null and discount >= 0 and type_id in (select type_id from promo_types)",
    ),
    "bills_head": first_rows(
        "all_heads", "billnum", "plant, calday", "billnum is not null and calday is not null and plant in (select plant from stores)"
    ),
    "bills_item": """
        select * from all_items
        where material is not null and rpa_sat >= 0 and qty > 0 and billnum in (select billnum from bills_head)""",
    "traffic": """
        select * from all_traffic
        where traffic_date is not null and quantity >= 0 and plant in (select plant from stores)""",
    "coupons": first_rows(
        "main.coupons",
        "coupon_id",
        "billnum, material, promo_id, plant, coupon_date, loaded_at nulls last",
        """coupon_id is not null and coupon_date is not null and plant in (select plant from stores)
          and (billnum, material) in (select (billnum, material) from bills_item)
          and (promo_id, material) in (select (promo_id, material) from promos)""",
    ),
}

KEPT_STORE_PERFORMANCE_SQL = "with " + ",\n".join(
    f"{name} as ({body}\n)" for name, body in (KEPT_CTES | {name: CTES[name] for name in MART_CTES if name not in KEPT_CTES}).items()
) + MART_SELECT
