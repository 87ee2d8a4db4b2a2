select cast(cast(date as timestamp) as date) as ride_date,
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
  from raw_daily_ridership where date is not null
