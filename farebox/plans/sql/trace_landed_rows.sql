with landed as (
    select 'subway_hourly' as dataset, run_date, chunk, landed_at from raw_subway_hourly
    union all select 'subway_hourly', run_date, chunk, landed_at from raw_subway_hourly_2023
    union all select 'bus_hourly', run_date, chunk, landed_at from raw_bus_hourly
    union all select 'daily_ridership', run_date, chunk, landed_at from raw_daily_ridership
    union all select 'bridges_tunnels', run_date, chunk, landed_at from raw_bridges_tunnels
), groups as (
    select dataset, run_date, chunk, landed_at, count(*) as records from landed group by all
), finished as (
    select * from extract_log where status = 'done' and finished_at is not null
), matched as (
    select g.*, l.log_id, l.run_id, cast(l.finished_at as timestamp) as finished_at, l.run_date = g.run_date as same_run,
           row_number() over (partition by g.dataset, g.run_date, g.chunk, g.landed_at order by l.finished_at desc nulls last, l.log_id desc) as n
    from groups g left join finished l on l.dataset = g.dataset and l.finished_at <= g.landed_at
)
select * exclude (n) from matched where n = 1
