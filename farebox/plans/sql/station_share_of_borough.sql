with s as (select cast(transit_timestamp as timestamp) as transit_ts,
         cast(cast(transit_timestamp as timestamp) as date) as transit_date,
         cast(hour(cast(transit_timestamp as timestamp)) as bigint) as transit_hour,
         cast(dayofweek(cast(transit_timestamp as timestamp)) + 1 as bigint) as day_of_week,
         station_complex_id, station_complex as station_complex_name, borough,
         fare_class_category, payment_method,
         cast(round(cast(ridership as double)) as bigint) as ridership,
         cast(round(cast(transfers as double)) as bigint) as transfers,
         cast(latitude as double) as latitude, cast(longitude as double) as longitude
  from raw_subway_hourly where transit_timestamp is not null),
g as (select cast(date_trunc('month', transit_date) as date) as month_start, borough, station_complex_id,
             cast(coalesce(sum(ridership), 0) as bigint) as station_ridership
      from s where borough is not null and station_complex_id is not null group by 1, 2, 3)
select *, cast(sum(station_ridership) over (partition by month_start, borough) as bigint) as borough_ridership,
       case when sum(station_ridership) over (partition by month_start, borough) = 0 then null
            else cast(station_ridership as double) / sum(station_ridership) over (partition by month_start, borough) end as share
from g
