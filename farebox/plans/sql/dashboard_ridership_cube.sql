with n as (select substr(transit_timestamp, 1, 7) as m, max(run_date) as run from raw_subway_hourly group by 1),
t as (
  select cast(date_trunc('month', cast(transit_timestamp as timestamp)) as date) as month_start, borough,
         case when hour(cast(transit_timestamp as timestamp)) between 7 and 9 then 'AM Peak'
              when hour(cast(transit_timestamp as timestamp)) between 10 and 16 then 'Midday'
              when hour(cast(transit_timestamp as timestamp)) between 17 and 19 then 'PM Peak'
              when hour(cast(transit_timestamp as timestamp)) between 20 and 23 then 'Evening' else 'Overnight' end as time_period,
         lower(trim(payment_method)) as payment_method, station_complex_id, round(cast(ridership as double)) as rides
  from raw_subway_hourly join n on substr(transit_timestamp, 1, 7) = m and run_date = run)
select month_start, borough, time_period, payment_method, grouping(borough) = 1 as all_boroughs,
       grouping(time_period) = 1 as all_periods, grouping(payment_method) = 1 as all_methods,
       cast(sum(rides) as bigint) as ridership,
       cast(count(distinct station_complex_id) filter (where rides > 0) as bigint) as stations
from t group by month_start, cube (borough, time_period, payment_method)
