"""Reference SQL for outages, anomalies, promotion response and the history of figures (DuckDB, raw tables).

Where the jobs work on ranges of hours or on sums, these statements list every hour and row.
"""

from __future__ import annotations

from tillwise.plans.mart_sql import CTES, half_away

_LINES = ("clean_lines", "bills_head", "bills_item", "bill_lines", "traffic")


def _with(*names: str) -> str:
    return "with " + ",\n".join(f"{name} as ({CTES[name]}\n)" for name in names)


_SILENT = """
counted as (
    select plant, sensor_id, date_diff('day', date '2024-01-01', cast(ts as date)) * 14 + hour(ts) - 8 as h, sum(quantity) as q
    from (select distinct plant, sensor_id, ts, quantity from traffic_intervals where quantity is not null)
    where plant in (select plant from stores) and ts >= '2024-01-01' and ts < '2024-07-01' and hour(ts) between 8 and 21
    group by all),
since as (select plant, sensor_id, min(h) as first, 182 - min(h) // 14 as days from counted group by all),
typical as (select plant, sensor_id, h % 14 as hour_of_day, sum(q) as q from counted group by all),
silent as (
    select s.plant, s.sensor_id, s.days, a.h, coalesce(t.q, 0) as q,
           a.h - row_number() over (partition by s.plant, s.sensor_id order by a.h) as run
    from since s join (select unnest(range(182 * 14)) as h) a on a.h > s.first
    left join typical t on t.plant = s.plant and t.sensor_id = s.sensor_id and t.hour_of_day = a.h % 14
    where not exists (select 1 from counted c where c.plant = s.plant and c.sensor_id = s.sensor_id and c.h = a.h)),
outages as (
    select plant, sensor_id, run, any_value(days) as days, min(h) as first, max(h) as last, count(*) as hours, sum(q) as missed
    from silent group by plant, sensor_id, run having sum(q) >= 5 * any_value(days))
"""

_MOMENT = "cast(timestamp '2024-01-01 08:00:00' + to_days(cast({0} // 14 as integer)) + to_hours({0} % 14) as timestamp)"

SENSOR_OUTAGES_SQL = f"""
with {_SILENT}
select plant, sensor_id, {_MOMENT.format("first")} as first_hour, {_MOMENT.format("last")} as last_hour,
       hours as silent_hours, cast(missed as double) / days as missed_visitors
from outages
"""

OUTAGE_SALES_SQL = f"""{_with(*_LINES)}, {_SILENT},
spoiled as (
    select s.plant, date '2024-01-01' + cast(s.h // 14 as integer) as calday, count(distinct s.sensor_id) as silent_counters,
           count(*) as silent_hours, sum(cast(s.q as double) / s.days) as missed_visitors
    from silent s join outages o on o.plant = s.plant and o.sensor_id = s.sensor_id and o.run = s.run group by all),
sales as (
    select plant, calday, count(distinct billnum) as bills_count, cast(coalesce(sum(rpa_sat), 0) as decimal(28,2)) as gross_revenue
    from bill_lines group by plant, calday)
select s.plant, s.calday, bills_count, gross_revenue, silent_counters, silent_hours, coalesce(t.quantity, 0) as traffic, missed_visitors,
       case when t.quantity > 0 then 100.0 * cast(bills_count as double) / t.quantity end as counted_conversion_pct,
       case when coalesce(t.quantity, 0) + missed_visitors > 0
            then 100.0 * cast(bills_count as double) / (coalesce(t.quantity, 0) + missed_visitors) end as corrected_conversion_pct
from sales s join spoiled o on o.plant = s.plant and o.calday = s.calday
left join traffic t on t.plant = s.plant and t.traffic_date = s.calday
"""

REVENUE_ANOMALIES_SQL = f"""{_with(*_LINES[:4])},
revenue as (
    select plant, calday, coalesce(sum(rpa_sat), 0) as revenue from bill_lines
    where plant in (select plant from stores) and calday >= '2024-01-01' and calday < '2024-07-01' group by plant, calday),
days as (
    select plant, unnest(range(min(calday), max(calday) + 1, interval 1 day)) as day from revenue group by plant),
filled as (
    select d.plant, cast(d.day as date) as sales_date, cast(coalesce(r.revenue, 0) * 10000 as hugeint) as r
    from days d left join revenue r on r.plant = d.plant and r.calday = d.day),
ranked as (
    select *, count(*) over w as n, row_number() over (w order by r) as k from filled window w as (partition by plant, dayofweek(sales_date))),
usual as (
    select plant, dayofweek(sales_date) as weekday, sum(r) // count(*) as u from ranked where k in ((n + 1) // 2, (n + 2) // 2) group by all),
distance as (
    select f.*, u.u, abs(f.r - u.u) as d, u.weekday from filled f join usual u on u.plant = f.plant and u.weekday = dayofweek(f.sales_date)),
far as (select *, count(*) over w as n, row_number() over (w order by d) as k from distance window w as (partition by plant, weekday)),
spreads as (select plant, weekday, sum(d) // count(*) as s from far where k in ((n + 1) // 2, (n + 2) // 2) group by all)
select d.plant, d.sales_date, cast(d.r * 0.0001 as decimal(28,2)) as revenue, cast(d.u * 0.0001 as decimal(28,4)) as usual_revenue,
       cast(s.s * 0.0001 as decimal(28,4)) as spread
from distance d join spreads s on s.plant = d.plant and s.weekday = d.weekday where d.d > 5 * s.s
"""

TRAFFIC_AS_OF_SQL = """
with refreshes as (
    select cast(unnest(range(
        (select min(cast(loaded_at as date)) from traffic_intervals),
        (select max(cast(loaded_at as date)) + 2 from traffic_intervals), interval 1 day)) as date) as known_from),
counts as (
    select plant, cast(ts as date) as traffic_date, known_from, cast(sum(quantity) as bigint) as quantity
    from (select distinct r.known_from, t.plant, t.sensor_id, t.ts, t.quantity
          from refreshes r join traffic_intervals t on t.loaded_at < r.known_from + interval 5 hour)
    group by all),
steps as (
    select *, lag(quantity) over w as before, row_number() over w as n from counts
    window w as (partition by plant, traffic_date order by known_from))
select plant, traffic_date, known_from, quantity from steps where n = 1 or quantity is distinct from before
"""

_LOAD = """
    select h.billnum, h.plant, h.calday, i.material, i.rpa_sat, i.qty
    from (select distinct billnum, plant, calday from receipt_lines where {0}) h
    join (select billnum, material, cast(sum(rpa_sat) as decimal(18,2)) as rpa_sat, cast(sum(qty) as bigint) as qty
          from (select distinct billnum, posnr, plant, calday, material, rpa_sat, qty from receipt_lines where {0})
          group by billnum, material) i on i.billnum = h.billnum"""

LOAD_DIFF_SQL = f"""
with o as ({_LOAD.format("loaded_at < '2024-07-01 05:00'")}),
n as ({_LOAD.format("true")})
select coalesce(o.billnum, n.billnum) as billnum, coalesce(o.plant, n.plant) as plant, coalesce(o.calday, n.calday) as calday,
       coalesce(o.material, n.material) as material,
       case when o.billnum is null then 'added' when n.billnum is null then 'removed' else 'changed' end as change,
       o.rpa_sat as old_rpa_sat, n.rpa_sat as new_rpa_sat, o.qty as old_qty, n.qty as new_qty
from o full join n on o.billnum = n.billnum and o.plant is not distinct from n.plant
     and o.calday is not distinct from n.calday and o.material is not distinct from n.material
where o.billnum is null or n.billnum is null or o.rpa_sat is distinct from n.rpa_sat or o.qty is distinct from n.qty
"""

PROMO_RESPONSE_SQL = f"""{_with("clean_lines", "bills_item", "coupon_matches", "priced")},
granted as (select billnum, material, sum(amount_u12) as amount, count(amount_u12) as coupons from priced group by all),
points as (
    select i.material, cast(i.qty as hugeint) as y,
           case when coalesce(g.coupons, 0) = 0 then cast(0 as hugeint)
                else cast({half_away("(cast(g.amount as hugeint) * i.qty)", "(g.coupons * cast(i.rpa_sat * 100 as hugeint) * 10000)")} as hugeint) end as x
    from bills_item i left join granted g on g.billnum = i.billnum and g.material = i.material
    where i.material is not null and i.qty > 0 and i.rpa_sat > 0),
sums as (
    select material, count(*) as items, count(*) filter (x <> 0) as discounted_items, cast(sum(x) as hugeint) as sx, cast(sum(y) as hugeint) as sy,
           cast(sum(x * x) as hugeint) as sxx, cast(sum(x * y) as hugeint) as sxy, cast(sum(y * y) as hugeint) as syy
    from points group by material having count(*) >= 3),
fitted as (
    select *, cast(items * sxx - sx * sx as double) as xx, cast(items * sxy - sx * sy as double) as xy, cast(items * syy - sy * sy as double) as yy
    from sums where items * sxx <> sx * sx)
select material, items, discounted_items, round((cast(sy as double) - xy / xx * cast(sx as double)) / items, 6) as base_units,
       round(xy / xx * 10000, 6) as units_per_point, case when yy > 0 then round(xy / xx * xy / yy, 6) end as r_squared
from fitted
"""
