with b as (select cast(transit_timestamp as timestamp) as transit_ts,
         cast(cast(transit_timestamp as timestamp) as date) as transit_date,
         cast(hour(cast(transit_timestamp as timestamp)) as bigint) as transit_hour,
         cast(dayofweek(cast(transit_timestamp as timestamp)) + 1 as bigint) as day_of_week,
         bus_route, fare_class_category, payment_method,
         cast(round(cast(ridership as double)) as bigint) as ridership,
         cast(round(cast(transfers as double)) as bigint) as transfers
  from raw_bus_hourly where transit_timestamp is not null)
select transit_date, bus_route, cast(sum(ridership) as bigint) as daily_ridership,
       cast(sum(transfers) as bigint) as daily_transfers
from b group by all
