with b as (select cast(date_trunc('month', cast(cast(transit_timestamp as timestamp) as date)) as date) as month_start,
                  bus_route, cast(hour(cast(transit_timestamp as timestamp)) as bigint) as transit_hour,
                  cast(round(cast(ridership as double)) as bigint) as ridership
           from raw_bus_hourly where transit_timestamp is not null and bus_route is not null),
h as (select month_start, bus_route, transit_hour, cast(coalesce(sum(ridership), 0) as bigint) as hour_ridership
      from b group by 1, 2, 3)
select *, max(hour_ridership) over (partition by month_start, bus_route) as peak_hour_ridership,
       case when max(hour_ridership) over (partition by month_start, bus_route) = 0 then null
            else cast(hour_ridership as double) / max(hour_ridership) over (partition by month_start, bus_route) end as load_factor
from h
