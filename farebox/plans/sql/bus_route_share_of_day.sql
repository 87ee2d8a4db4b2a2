with b as (select cast(cast(transit_timestamp as timestamp) as date) as transit_date, bus_route,
                  cast(round(cast(ridership as double)) as bigint) as ridership
           from raw_bus_hourly where transit_timestamp is not null),
r as (select transit_date, bus_route, cast(coalesce(sum(ridership), 0) as bigint) as route_ridership from b group by 1, 2)
select *, cast(sum(route_ridership) over (partition by transit_date) as bigint) as day_ridership,
       case when sum(route_ridership) over (partition by transit_date) = 0 then null
            else cast(route_ridership as double) / sum(route_ridership) over (partition by transit_date) end as share
from r
