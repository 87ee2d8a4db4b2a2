with b as (select cast(transit_timestamp as timestamp) as transit_ts,
         cast(cast(transit_timestamp as timestamp) as date) as transit_date,
         cast(hour(cast(transit_timestamp as timestamp)) as bigint) as transit_hour,
         cast(dayofweek(cast(transit_timestamp as timestamp)) + 1 as bigint) as day_of_week,
         bus_route, fare_class_category, payment_method,
         cast(round(cast(ridership as double)) as bigint) as ridership,
         cast(round(cast(transfers as double)) as bigint) as transfers
  from raw_bus_hourly where transit_timestamp is not null)
select transit_date, bus_route, transit_hour, cast(sum(ridership) as bigint) as total_ridership,
       case when transit_hour between 7 and 9 then 'AM Peak' when transit_hour between 10 and 16 then 'Midday'
              when transit_hour between 17 and 19 then 'PM Peak' when transit_hour between 20 and 23 then 'Evening'
              else 'Overnight' end as time_period
from b group by transit_date, bus_route, transit_hour
