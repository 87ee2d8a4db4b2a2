with r as (select * from raw_subway_hourly union all by name select * from raw_subway_hourly_2023),
n as (select substr(transit_timestamp, 1, 7) as m, max(run_date) as run from r group by 1),
monthly as (
  select cast(date_trunc('month', cast(transit_timestamp as timestamp)) as date) as month_start, station_complex_id,
         cast(sum(round(cast(ridership as double))) as bigint) as monthly_ridership
  from r join n on substr(transit_timestamp, 1, 7) = m and run_date = run
  where station_complex_id is not null group by 1, 2)
select a.month_start, a.station_complex_id, a.monthly_ridership, b.monthly_ridership as prior_year_ridership,
       cast(a.monthly_ridership as double) / nullif(b.monthly_ridership, 0) as recovery_ratio
from monthly a left join monthly b
  on a.station_complex_id = b.station_complex_id and a.month_start = b.month_start + interval 12 month
