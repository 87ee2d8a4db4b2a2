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
    qualify run_date = max(run_date) over (partition by cast(strptime(substr(date, 1, 7), '%Y-%m') as date))) where date is not null), m as (select ride_date, 'Subway' as transport_mode, subway_ridership as ridership, subway_pct_pre_pandemic as pct_pre_pandemic from d
  union all select ride_date, 'Bus', bus_ridership, bus_pct_pre_pandemic from d
  union all select ride_date, 'LIRR', lirr_ridership, lirr_pct_pre_pandemic from d
  union all select ride_date, 'Metro-North', metro_north_ridership, metro_north_pct_pre_pandemic from d
  union all select ride_date, 'SIR', sir_ridership, cast(null as double) from d
  union all select ride_date, 'Access-A-Ride', access_a_ride_ridership, cast(null as double) from d
  union all select ride_date, 'Bridges & Tunnels', bridges_tunnels_traffic, cast(null as double) from d), t as (select cast(date_trunc('month', ride_date) as date) as month_start, transport_mode,
       cast(sum(ridership) as bigint) as monthly_ridership, avg(pct_pre_pandemic) as avg_pct_pre_pandemic,
       cast(count(*) as bigint) as days_in_month
from m group by all)
select a.month_start, a.transport_mode, a.monthly_ridership, b.monthly_ridership as prior_year_ridership,
       case when b.monthly_ridership is null or b.monthly_ridership = 0 or a.monthly_ridership is null then null
            else cast(a.monthly_ridership as double) / b.monthly_ridership end as yoy_ratio
from t a left join t b on a.transport_mode = b.transport_mode and b.month_start = a.month_start - interval 12 month
