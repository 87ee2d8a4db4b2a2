with landed as (
    select 'raw_subway_hourly' as table_name, substr(transit_timestamp, 1, 7) as month, run_date,
           cast(row(*columns(* exclude (run_date, chunk, landed_at))) as varchar) as record from raw_subway_hourly
    union all select 'raw_bus_hourly', substr(transit_timestamp, 1, 7), run_date,
           cast(row(*columns(* exclude (run_date, chunk, landed_at))) as varchar) from raw_bus_hourly
    union all select 'raw_daily_ridership', substr(date, 1, 7), run_date,
           cast(row(*columns(* exclude (run_date, chunk, landed_at))) as varchar) from raw_daily_ridership
    union all select 'raw_bridges_tunnels', substr(collection_date, 1, 7), run_date,
           cast(row(*columns(* exclude (run_date, chunk, landed_at))) as varchar) from raw_bridges_tunnels
), counted as (
    select *, count(*) as n from landed where month is not null group by all
), firsts as (
    select table_name, month, min(run_date) as first_run from counted group by all
)
select c.table_name, cast(c.month || '-01' as date) as event_month, c.run_date, cast(sum(c.n) as bigint) as rows,
       cast(sum(case when c.run_date > first_run then greatest(c.n - coalesce(f.n, 0), 0) else 0 end) as bigint) as late_rows,
       sum(case when c.run_date > first_run then greatest(c.n - coalesce(f.n, 0), 0) else 0 end) / sum(c.n) as late_share
from counted c join firsts using (table_name, month)
left join counted f on f.table_name = c.table_name and f.month = c.month and f.record = c.record and f.run_date = first_run
group by c.table_name, c.month, c.run_date
