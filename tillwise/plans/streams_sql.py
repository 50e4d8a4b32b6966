"""Reference SQL for what the streaming jobs hold once everything has landed (DuckDB, raw tables)."""

from __future__ import annotations

STORE_DAILY_SALES_SQL = """
with lines as (select distinct billnum, posnr, plant, calday, material, rpa_sat, qty from receipt_lines)
select plant, calday, cast(sum(rpa_sat) as decimal(28,2)) as gross_revenue, cast(sum(qty) as bigint) as sold_quantity,
       cast(count(distinct billnum) as bigint) as bills_count
from lines group by plant, calday"""

FIRST_COUPONS_SQL = """
select coupon_id, plant, billnum, material, promo_id, coupon_date, loaded_at from (
    select *, row_number() over (
        partition by coupon_id
        order by loaded_at asc nulls last, plant asc nulls last, billnum asc nulls last,
                 material asc nulls last, promo_id asc nulls last, coupon_date asc nulls last) as rn
    from coupons)
where rn = 1"""

# For every line: the greatest sales date, not after its own landing date, among lines landed
# strictly earlier, minus two days; lines dated before that mark are late.
LATE_LINES_SQL = """
with marks as (
    select loaded_at,
           max(eligible) over (order by loaded_at rows between unbounded preceding and 1 preceding) as top
    from (select loaded_at, max(case when calday <= cast(loaded_at as date) then calday end) as eligible
          from receipt_lines group by loaded_at)
)
select r.billnum, r.posnr, r.plant, r.calday, r.material, r.rpa_sat, r.qty, r.loaded_at,
       cast((m.top - 2) - r.calday as integer) as lag_days
from receipt_lines r join marks m on m.loaded_at = r.loaded_at
where r.calday is not null and r.calday < m.top - 2"""
