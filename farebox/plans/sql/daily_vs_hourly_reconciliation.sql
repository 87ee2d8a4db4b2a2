with d as (select cast(cast(date as timestamp) as date) as ride_date,
         cast(subways_total_estimated_ridership as bigint) as subway_ridership,
         cast(subways_of_comparable_pre_pandemic_day as double) as subway_pct_pre_pandemic,
         cast(buses_total_estimated_ridersip as bigint) as bus_ridership,
         cast(buses_of_comparable_pre_pandemic_day as double) as bus_pct_pre_pandemic,
         cast(lirr_total_estimated_ridership as bigint) as lirr_ridership,
         cast(lirr_of_comparable_pre_pandemic_day as double) as lirr_pct_pre_pandemic,
         cast(metro_north_total_estimated_ridership as bigint) as metro_north_ridership,
         cast(metro_north_of_comparable_pre_pandemic_day as double) as metro_north_pct_pre_pandemic,
         cast(access_a_ride_total_scheduled_trips as bigint) as access_a_ride_ridership,
         cast(bridges_and_tunnels_total_traffic as bigint) as bridges_tunnels_traffic,
         cast(staten_island_railway_total_estimated_ridership as bigint) as sir_ridership
  from (select *, cast(strptime(substr(date, 1, 7), '%Y-%m') as date) as event_month from raw_daily_ridership
    qualify run_date = max(run_date) over (partition by cast(strptime(substr(date, 1, 7), '%Y-%m') as date))) where date is not null),
dt as (select ride_date, cast(sum(subway_ridership) as bigint) as daily_total from d group by 1),
s as (select cast(cast(transit_timestamp as timestamp) as date) as transit_date,
             cast(round(cast(ridership as double)) as bigint) as ridership
      from (select *, cast(strptime(substr(transit_timestamp, 1, 7), '%Y-%m') as date) as event_month from raw_subway_hourly
    qualify run_date = max(run_date) over (partition by cast(strptime(substr(transit_timestamp, 1, 7), '%Y-%m') as date))) where transit_timestamp is not null and transit_mode = 'subway'),
ht as (select transit_date as ride_date, cast(sum(ridership) as bigint) as hourly_total from s group by 1)
select coalesce(dt.ride_date, ht.ride_date) as ride_date, daily_total, hourly_total,
       case when daily_total is null or hourly_total is null or daily_total = 0 then null
            else cast(hourly_total as double) / daily_total end as ratio
from dt full join ht on dt.ride_date = ht.ride_date
