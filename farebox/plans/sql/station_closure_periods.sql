with r as (select * from raw_subway_hourly union all by name select * from raw_subway_hourly_2023),
n as (select substr(transit_timestamp, 1, 7) as m, max(run_date) as run from r group by 1),
days as (
  select station_complex_id, cast(cast(transit_timestamp as timestamp) as date) as d, sum(round(cast(ridership as double))) as riders
  from r join n on substr(transit_timestamp, 1, 7) = m and run_date = run
  where station_complex_id is not null group by 1, 2),
calendar as (select cast(unnest(generate_series((select min(d) from days), (select max(d) from days), interval 1 day)) as date) as d),
first_open as (select station_complex_id, min(d) as opened from days where riders > 0 group by 1),
shut as (
  select f.station_complex_id, c.d, c.d - cast(row_number() over (partition by f.station_complex_id order by c.d) as integer) as island
  from first_open f join calendar c on c.d > f.opened
  where not exists (select 1 from days x where x.station_complex_id = f.station_complex_id and x.d = c.d and x.riders > 0))
select station_complex_id, min(d) as closed_from, max(d) as closed_to, cast(count(*) as bigint) as days,
       max(d) < (select max(d) from days) as reopened
from shut group by station_complex_id, island having count(*) >= 7
