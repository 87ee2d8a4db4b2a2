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
  from raw_daily_ridership where date is not null), m as (select ride_date, 'Subway' as transport_mode, subway_ridership as ridership, subway_pct_pre_pandemic as pct_pre_pandemic from d
  union all select ride_date, 'Bus', bus_ridership, bus_pct_pre_pandemic from d
  union all select ride_date, 'LIRR', lirr_ridership, lirr_pct_pre_pandemic from d
  union all select ride_date, 'Metro-North', metro_north_ridership, metro_north_pct_pre_pandemic from d
  union all select ride_date, 'SIR', sir_ridership, cast(null as double) from d
  union all select ride_date, 'Access-A-Ride', access_a_ride_ridership, cast(null as double) from d
  union all select ride_date, 'Bridges & Tunnels', bridges_tunnels_traffic, cast(null as double) from d), c as (select cast(d as date) as date_day, cast(year(d) as bigint) as year, cast(quarter(d) as bigint) as quarter,
         cast(month(d) as bigint) as month, strftime(d, '%B') as month_name, strftime(d, '%A') as day_name,
         dayofweek(d) in (0, 6) as is_weekend
  from range(date '2020-01-01', date '2025-01-07', interval 1 day) t(d))
select m.ride_date, m.transport_mode, m.ridership, m.pct_pre_pandemic, c.day_name, c.is_weekend, c.month_name, c.quarter, c.year
from m left join c on m.ride_date = c.date_day
