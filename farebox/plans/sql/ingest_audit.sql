with r as (
  select 'subway_hourly' as dataset, run_date, cast(strptime(substr(transit_timestamp, 1, 7), '%Y-%m') as date) as event_month, chunk, landed_at from raw_subway_hourly
  union all select 'bus_hourly', run_date, cast(strptime(substr(transit_timestamp, 1, 7), '%Y-%m') as date), chunk, landed_at from raw_bus_hourly
  union all select 'daily_ridership', run_date, cast(strptime(substr(date, 1, 7), '%Y-%m') as date), chunk, landed_at from raw_daily_ridership
  union all select 'bridges_tunnels', run_date, cast(strptime(substr(collection_date, 1, 7), '%Y-%m') as date), chunk, landed_at from raw_bridges_tunnels
  union all select 'stations', run_date, cast(null as date), chunk, cast(null as timestamp) from raw_stations)
select dataset, run_date, event_month, cast(count(*) as bigint) as records, cast(count(distinct chunk) as bigint) as chunks,
       min(landed_at) as first_landed_at, max(landed_at) as last_landed_at
from r group by 1, 2, 3
