"""Reference SQL for the store, product, calendar and diagnostic reports (DuckDB, raw tables)."""

from __future__ import annotations

from tillwise.plans.mart_sql import CTES, MART_CTES, MART_SELECT, cents_to_money, half_away, ratio

LINES = ("clean_lines", "bills_head", "bills_item", "bill_lines")
PRICED = ("clean_lines", "bills_item", "coupon_matches", "priced")


def _with(final: str, *names: str, extra: dict[str, str] | None = None) -> str:
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    parts = [f"{n} as ({CTES[n]}\n)" for n in seen]
    parts += [f"{n} as ({body}\n)" for n, body in (extra or {}).items()]
    return "with " + ",\n".join(parts) + "\n" + final


_AMOUNT = "cast(cast(amount_u12 as decimal(38,0)) * 0.000000000001 as decimal(28,12))"

STORE_DAILY_PERFORMANCE_SQL = _with(
    f"""
    select coalesce(s.plant, t.plant) as plant, coalesce(s.calday, t.traffic_date) as sales_date,
           cast(coalesce(s.gross, 0) as decimal(18,2)) as gross_revenue,
           cast(coalesce(s.units, 0) as bigint) as sold_quantity,
           cast(coalesce(s.bills, 0) as bigint) as bills_count,
           cast(coalesce(t.visitors, 0) as bigint) as traffic,
           {ratio("cast(coalesce(s.bills, 0) as hugeint) * 10000", "cast(coalesce(t.visitors, 0) as hugeint)", 8)} as conversion_rate_pct
    from (select plant, calday, sum(rpa_sat) as gross, sum(qty) as units, count(distinct billnum) as bills
          from bill_lines where plant is not null and calday is not null group by plant, calday) s
    full join (select plant, traffic_date, sum(quantity) as visitors from traffic
               where plant is not null and traffic_date is not null group by plant, traffic_date) t
      on s.plant = t.plant and s.calday = t.traffic_date""",
    *LINES,
    "traffic",
)

STORE_MONTH_ROLLUP_SQL = _with(
    """
    select case when grouping(plant, month) = 0 then 'store_month'
                when grouping(plant, month) = 1 then 'store' else 'total' end as level,
           plant, month, cast(sum(rpa_sat) as decimal(28,2)) as gross_revenue,
           cast(count(distinct billnum) as bigint) as bills_count
    from (select *, date_trunc('month', calday) :: date as month from bill_lines)
    group by rollup (plant, month)""",
    *LINES,
)

PROMO_PERFORMANCE_SQL = _with(
    f"""
    select p.promo_id, cast(p.products as bigint) as products,
           cast(coalesce(r.redeemed, 0) as bigint) as coupons_redeemed,
           cast(coalesce(g.priced, 0) as bigint) as coupons_priced,
           {cents_to_money(half_away("coalesce(g.u12, 0)", "cast(10000000000 as hugeint)"))} as discount_total
    from (select promo_id, count(distinct material) as products from promos group by promo_id) p
    left join (select promo_id, count(distinct coupon_id) as redeemed from coupons group by promo_id) r
      on r.promo_id = p.promo_id
    left join (select promo_id, count(*) as priced, sum(amount_u12) as u12 from priced group by promo_id) g
      on g.promo_id = p.promo_id""",
    *PRICED,
)

PROMO_TYPE_DISCOUNTS_SQL = _with(
    f"""
    select type_id, cast(count(*) as bigint) as coupons,
           cast(count(*) filter (where amount_u12 is null) as bigint) as null_amounts,
           {cents_to_money(half_away("coalesce(sum(amount_u12), 0)", "cast(10000000000 as hugeint)"))} as discount_total
    from priced group by type_id""",
    *PRICED,
)

MATERIAL_SALES_SQL = _with(
    """
    select material, cast(sum(rpa_sat) as decimal(28,2)) as revenue, cast(sum(qty) as bigint) as units,
           cast(count(distinct billnum) as bigint) as receipts
    from bills_item group by material""",
    "clean_lines",
    "bills_item",
)

TOP_MATERIALS_PER_STORE_SQL = _with(
    """
    select plant, cast(rank as integer) as rank, material, revenue, units from (
        select plant, material, cast(sum(rpa_sat) as decimal(28,2)) as revenue, cast(sum(qty) as bigint) as units,
               row_number() over (partition by plant order by sum(rpa_sat) desc, material asc) as rank
        from bill_lines
        where plant is not null and material is not null and rpa_sat is not null
        group by plant, material)
    where rank <= 10""",
    *LINES,
)

DAILY_CONVERSION_SQL = _with(
    f"""
    select t.plant, t.traffic_date, t.quantity as traffic, cast(coalesce(b.bills, 0) as bigint) as bills_count,
           {ratio("cast(coalesce(b.bills, 0) as hugeint) * 10000", "cast(t.quantity as hugeint)", 8)} as conversion_rate_pct
    from traffic t
    left join (select plant, calday, count(distinct billnum) as bills from bill_lines group by plant, calday) b
      on b.plant = t.plant and b.calday = t.traffic_date
    where t.quantity > 0""",
    *LINES,
    "traffic",
)

HOURLY_TRAFFIC_PROFILE_SQL = """
with intervals as (select distinct plant, sensor_id, ts, quantity from traffic_intervals),
days as (select plant, count(distinct cast(ts as date)) as days from intervals group by plant)
select i.plant, cast(hour(i.ts) as integer) as hour, cast(sum(i.quantity) as bigint) as visitors,
       cast(d.days as bigint) as days, cast(sum(i.quantity) as double) / d.days as avg_visitors
from intervals i join days d on d.plant = i.plant
group by i.plant, hour(i.ts), d.days"""

_DAILY = """
    select plant, calday, cast(coalesce(sum(rpa_sat), 0) as decimal(28,2)) as gross_revenue
    from bill_lines where plant is not null and calday is not null group by plant, calday"""

ROLLING_7DAY_STORE_REVENUE_SQL = _with(
    """
    select a.plant, a.calday, a.gross_revenue, cast(sum(b.gross_revenue) as decimal(28,2)) as revenue_7d
    from daily a join daily b on b.plant = a.plant and b.calday between a.calday - 6 and a.calday
    group by a.plant, a.calday, a.gross_revenue""",
    *LINES,
    extra={"daily": _DAILY},
)

MONTH_TO_DATE_REVENUE_SQL = _with(
    """
    select a.plant, a.calday, a.gross_revenue, cast(sum(b.gross_revenue) as decimal(28,2)) as revenue_mtd
    from daily a join daily b
      on b.plant = a.plant and b.calday <= a.calday and date_trunc('month', b.calday) = date_trunc('month', a.calday)
    group by a.plant, a.calday, a.gross_revenue""",
    *LINES,
    extra={"daily": _DAILY},
)

WEEK_OVER_WEEK_GROWTH_SQL = _with(
    f"""
    select w.plant, w.week_start, w.gross_revenue, p.gross_revenue as prev_revenue,
           case when p.gross_revenue is null or p.gross_revenue = 0 then null
                else {cents_to_money(half_away("(cast(w.gross_revenue * 100 as hugeint) - cast(p.gross_revenue * 100 as hugeint)) * 10000", "cast(p.gross_revenue * 100 as hugeint)"))}
           end as growth_pct
    from weekly w left join weekly p on p.plant = w.plant and p.week_start = w.week_start - 7""",
    *LINES,
    extra={
        "weekly": """
            select plant, date_trunc('week', calday) :: date as week_start,
                   cast(coalesce(sum(rpa_sat), 0) as decimal(28,2)) as gross_revenue
            from bill_lines where plant is not null and calday is not null group by all"""
    },
)

BASKET_SIZE_DISTRIBUTION_SQL = _with(
    """
    select plant, units, cast(count(*) as bigint) as receipts
    from (select billnum, plant, cast(sum(qty) as bigint) as units from bill_lines group by billnum, plant)
    group by plant, units""",
    *LINES,
)

HEADER_CONFLICTS_SQL = _with(
    """
    select billnum, cast(count(*) as bigint) as headers,
           list_sort(list_distinct(list(plant) filter (where plant is not null))) as plants,
           list_sort(list_distinct(list(calday) filter (where calday is not null))) as caldays
    from bills_head group by billnum having count(*) >= 2""",
    "bills_head",
)

COUPON_STORE_MISMATCH_SQL = _with(
    f"""
    select c.coupon_id, c.plant, c.billnum,
           coalesce(h.plants, []::varchar[]) as receipt_plants, {_AMOUNT} as discount_amount
    from priced c
    left join (select billnum, list_sort(list_distinct(list(plant) filter (where plant is not null))) as plants
               from bills_head group by billnum) h on h.billnum = c.billnum
    where not list_contains(coalesce(h.plants, []::varchar[]), c.plant)""",
    *PRICED,
    "bills_head",
)

COUPON_ORPHANS_SQL = """
select c.*,
       not exists (select 1 from receipt_lines r where r.billnum = c.billnum and r.material = c.material) as missing_line,
       not exists (select 1 from promos p where p.promo_id = c.promo_id and p.material = c.material) as missing_promo
from coupons c
where not exists (select 1 from receipt_lines r where r.billnum = c.billnum and r.material = c.material)
   or not exists (select 1 from promos p where p.promo_id = c.promo_id and p.material = c.material)"""

TRAFFIC_COVERAGE_SQL = """
select plant, cast(ts as date) as traffic_date,
       cast(count(distinct sensor_id) as bigint) as sensors,
       cast(count(*) as bigint) as intervals,
       cast(count(*) filter (where non_null = 0) as bigint) as null_counts,
       cast(count(*) filter (where n_values >= 2) as bigint) as conflicting
from (select plant, sensor_id, ts, count(quantity) as non_null, count(distinct quantity) as n_values
      from traffic_intervals group by plant, sensor_id, ts)
group by plant, cast(ts as date)"""

SALES_WITHOUT_TRAFFIC_SQL = _with(
    """
    select plant, calday, cast(count(distinct billnum) as bigint) as bills_count,
           cast(coalesce(sum(rpa_sat), 0) as decimal(28,2)) as gross_revenue
    from bill_lines b
    where plant is not null and calday is not null
      and not exists (select 1 from traffic t where t.plant = b.plant and t.traffic_date = b.calday
                      and t.quantity is not null and t.quantity <> 0)
    group by plant, calday""",
    *LINES,
    "traffic",
)

LATE_ARRIVAL_REPORT_SQL = """
select table_name, days_late, cast(count(*) as bigint) as rows from (
    select 'receipt_lines' as table_name, cast(cast(loaded_at as date) - calday as integer) as days_late
    from receipt_lines where calday is not null
    union all
    select 'traffic_intervals', cast(cast(loaded_at as date) - cast(ts as date) as integer) from traffic_intervals
    union all
    select 'coupons', cast(cast(loaded_at as date) - coupon_date as integer) from coupons where coupon_date is not null)
group by table_name, days_late"""


def _duplicates(table: str, content: str) -> str:
    return f"""
    select '{table}' as table_name, cast(n as bigint) as row_count, cast(d as bigint) as distinct_rows,
           cast(c as bigint) as distinct_content, cast(n - d as bigint) as exact_copies, cast(d - c as bigint) as resent_copies
    from (select (select count(*) from {table}) as n,
                 (select count(*) from (select distinct * from {table})) as d,
                 (select count(*) from (select distinct {content} from {table})) as c)"""


DUPLICATE_LINE_REPORT_SQL = "\nunion all\n".join(
    [
        _duplicates("receipt_lines", "billnum, posnr, plant, calday, material, rpa_sat, qty"),
        _duplicates("traffic_intervals", "plant, sensor_id, ts, quantity"),
        _duplicates("coupons", "coupon_id, plant, billnum, material, promo_id, coupon_date"),
    ]
)

STORE_REVENUE_RANK_SQL = _with(
    """
    select plant, net_revenue, cast(rank() over (order by net_revenue desc) as integer) as net_rank,
           revenue_per_visitor, cast(rank() over (order by revenue_per_visitor desc) as integer) as visitor_rank
    from mart""",
    *MART_CTES,
    extra={"mart": MART_SELECT.replace("order by plant", "")},
)

_MONTHLY_SPINE = """
    select g.plant, g.month,
           cast(coalesce(s.gross_revenue, 0) * 100 as hugeint) as gross_c,
           coalesce(d.discount_u12, 0) as discount_u12,
           cast(coalesce(s.sold_quantity, 0) as hugeint) as units,
           cast(coalesce(s.bills_count, 0) as hugeint) as bills,
           cast(coalesce(t.traffic, 0) as hugeint) as visitors,
           cast(coalesce(c.promo_sold, 0) as hugeint) as coupons
    from (select st.plant, m.month from stores st, months m) g
    left join (select plant, date_trunc('month', calday) :: date as month, sum(rpa_sat) as gross_revenue,
                      sum(qty) as sold_quantity, count(distinct billnum) as bills_count
               from bill_lines where calday is not null group by all) s
      on s.plant = g.plant and s.month = g.month
    left join (select plant, month, sum(amount_u12) as discount_u12 from m_priced group by all) d
      on d.plant = g.plant and d.month = g.month
    left join (select plant, date_trunc('month', traffic_date) :: date as month, sum(quantity) as traffic
               from traffic where traffic_date is not null group by all) t
      on t.plant = g.plant and t.month = g.month
    left join (select plant, month, count(distinct coupon_id) as promo_sold from m_linked group by all) c
      on c.plant = g.plant and c.month = g.month"""

_MONTHLY_PRICED = f"""
    select coupon_id, month, plant,
           case
               when type_id = '001' then cast(discount * 100 as hugeint) * 10000000000
               when type_id = '002' then
                   case when qty = 0 or qty is null or rpa_sat is null or discount is null then null
                        else {half_away("(cast(rpa_sat * 100 as hugeint) * cast(discount * 100 as hugeint) * 1000000)", "cast(qty as hugeint)")}
                   end
               else cast(0 as hugeint)
           end as amount_u12
    from (select c.coupon_id, c.month, c.plant, p.type_id, p.discount, i.rpa_sat, i.qty,
                 row_number() over (partition by c.coupon_id, c.month
                     order by c.billnum asc nulls last, c.material asc nulls last, c.promo_id asc nulls last,
                              c.plant asc nulls last, p.type_id asc nulls last, p.discount asc nulls last) as rn
          from m_coupons c
          join bills_item i on i.billnum = c.billnum and i.material = c.material
          join promos p on p.promo_id = c.promo_id and p.material = c.material)
    where rn = 1"""

_MONTHLY_SELECT = MART_SELECT.replace("select plant, store_name,", "select plant, month,").replace("from spine\norder by plant", "from m_spine")

STORE_MONTHLY_PERFORMANCE_SQL = _with(
    _MONTHLY_SELECT,
    *LINES,
    "traffic",
    extra={
        "m_coupons": "select *, date_trunc('month', coupon_date) :: date as month from coupons where coupon_date is not null",
        "m_linked": """
            select c.* from m_coupons c
            where exists (select 1 from receipt_lines r where r.billnum = c.billnum and r.material = c.material)
              and exists (select 1 from promos p where p.promo_id = c.promo_id and p.material = c.material)""",
        "m_priced": _MONTHLY_PRICED,
        "months": """
            select distinct date_trunc('month', calday) :: date as month from bill_lines where calday is not null
            union select distinct date_trunc('month', traffic_date) :: date from traffic where traffic_date is not null
            union select distinct month from m_coupons""",
        "m_spine": _MONTHLY_SPINE,
    },
)

BILL_AMOUNT_MEDIAN_SQL = _with(
    """
    select plant, cast(max(n) as bigint) as receipts,
           cast(cast((cast(min(amount) * 100 as hugeint) + cast(max(amount) * 100 as hugeint)) * 5 as decimal(38,0)) * 0.001
                as decimal(18,3)) as median_amount
    from (select plant, amount, row_number() over (partition by plant order by amount) as pos,
                 count(*) over (partition by plant) as n
          from (select plant, billnum, sum(rpa_sat) as amount from bill_lines group by plant, billnum)
          where amount is not null)
    where pos = (n + 1) // 2 or pos = n // 2 + 1
    group by plant""",
    *LINES,
)

MATERIAL_PAIR_COUNTS_SQL = _with(
    """
    select a.material as material_a, b.material as material_b, cast(count(*) as bigint) as receipts,
           count(*) / (select count(distinct billnum) from bills_item where material is not null) as support
    from (select distinct billnum, material from bills_item where material is not null) a
    join (select distinct billnum, material from bills_item where material is not null) b
      on a.billnum = b.billnum and a.material < b.material
    group by a.material, b.material
    having count(*) >= 0.001 * (select count(distinct billnum) from bills_item where material is not null)""",
    "clean_lines",
    "bills_item",
)

QUARANTINE_INVALID_LINES_SQL = _with(
    """
    select * from (
        select l.*,
               case when l.plant is null or l.calday is null or l.material is null or l.rpa_sat is null or l.qty is null then 'null'
                    when not exists (select 1 from stores s where s.plant = l.plant) then 'unknown store'
                    when l.rpa_sat < 0 then 'negative revenue'
                    when l.qty <= 0 then 'non-positive quantity'
               end as reason
        from clean_lines l)
    where reason is not null""",
    "clean_lines",
)

PROMO_BASKET_UPLIFT_SQL = _with(
    f"""
    select plant, cast(n_with as bigint) as receipts_with_coupons, cast(n_without as bigint) as receipts_without,
           case when n_with > 0 then {cents_to_money(half_away("c_with", "n_with"))} end as avg_amount_with,
           case when n_without > 0 then {cents_to_money(half_away("c_without", "n_without"))} end as avg_amount_without,
           case when n_with > 0 and n_without > 0 and c_without <> 0
                then {cents_to_money(half_away("(c_with * n_without - c_without * n_with) * 10000", "(c_without * n_with)"))}
           end as uplift_pct
    from (
        select a.plant,
               cast(count(*) filter (where c.billnum is not null) as hugeint) as n_with,
               cast(count(*) filter (where c.billnum is null) as hugeint) as n_without,
               cast(coalesce(sum(a.amount) filter (where c.billnum is not null), 0) * 100 as hugeint) as c_with,
               cast(coalesce(sum(a.amount) filter (where c.billnum is null), 0) * 100 as hugeint) as c_without
        from (select plant, billnum, sum(rpa_sat) as amount from bill_lines where plant is not null
              group by plant, billnum having sum(rpa_sat) is not null) a
        left join (select distinct billnum from linked) c on c.billnum = a.billnum
        group by a.plant)""",
    *LINES,
    "linked",
)

OVERDISCOUNTED_ITEMS_SQL = _with(
    f"""
    select billnum, material, rpa_sat, qty, coupons, {cents_to_money(half_away("total", "cast(10000000000 as hugeint)"))} as discount_total,
           coalesce(coupons > qty, false) as too_many_coupons,
           coalesce(total > cast(rpa_sat * 100 as hugeint) * 10000000000, false) as above_revenue
    from (select billnum, material, rpa_sat, qty, count(*) as coupons, cast(coalesce(sum(amount_u12), 0) as hugeint) as total
          from priced group by billnum, material, rpa_sat, qty)
    where coalesce(coupons > qty, false) or coalesce(total > cast(rpa_sat * 100 as hugeint) * 10000000000, false)""",
    *PRICED,
)

# What a month's close saw is built month by month from the rows landed before it.
MONTH_CLOSE_RESTATEMENTS_SQL = _with(
    f"""
    select plant, month, cast(coalesce(then_revenue, 0) as decimal(28,2)) as reported_revenue,
           cast(now_revenue as decimal(28,2)) as current_revenue,
           cast(now_revenue - coalesce(then_revenue, 0) as decimal(28,2)) as change,
           case when coalesce(then_revenue, 0) <> 0 then
               {cents_to_money(half_away("cast((now_revenue - then_revenue) * 100 as hugeint) * 10000", "cast(then_revenue * 100 as hugeint)"))} end as change_pct,
           coalesce(then_bills, 0) as reported_bills, now_bills as current_bills
    from current_months left join closed_months using (plant, month)""",
    *LINES,
    extra={
        "current_months": """
            select plant, cast(date_trunc('month', calday) as date) as month, coalesce(sum(rpa_sat), 0) as now_revenue,
                   count(distinct billnum) as now_bills
            from bill_lines where plant is not null and calday is not null group by 1, 2""",
        "landed": """
            select distinct m.month, billnum, posnr, plant, calday, material, rpa_sat, qty
            from receipt_lines r join (select distinct month from current_months) m
              on r.loaded_at < m.month + interval 1 month + interval 5 hour""",
        "closed_months": """
            select h.plant, h.month, sum(i.rpa_sat) as then_revenue, count(distinct h.billnum) as then_bills
            from (select distinct month, billnum, plant, calday from landed where date_trunc('month', calday) = month) h
            join (select month, billnum, material, sum(rpa_sat) as rpa_sat from landed group by 1, 2, 3) i using (month, billnum)
            group by 1, 2""",
    },
)


def bare_key(key: str) -> str:
    return f"ltrim(translate(trim({key}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0')"


def lost_keys(table: str, column: str, master: str, master_column: str) -> str:
    similar = f"select distinct {master_column} as k from {master} where {bare_key(master_column)} = {bare_key('found_key')}"
    return f"""
    select '{table}' as table_name, '{column}' as column_name, found_key, row_count,
           (select count(*) from ({similar})) as candidates,
           case when (select count(*) from ({similar})) = 1 then (select min(k) from ({similar})) end as proposed_key
    from (select {column} as found_key, count(*) as row_count from {table}
          where {column} is not null and {column} not in (select {master_column} from {master} where {master_column} is not null)
          group by 1)"""


KEY_REPAIRS_SQL = " union all ".join(
    [
        lost_keys("promos", "type_id", "promo_types", "type_id"),
        lost_keys("receipt_lines", "plant", "stores", "plant"),
        lost_keys("traffic_intervals", "plant", "stores", "plant"),
        lost_keys("coupons", "plant", "stores", "plant"),
        lost_keys("coupons", "billnum", "receipt_lines", "billnum"),
    ]
)
