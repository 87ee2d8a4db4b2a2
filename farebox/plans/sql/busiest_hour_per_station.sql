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
h as (select transit_date, station_complex_id, transit_hour, sum(ridership) as hour_total
      from s where station_complex_id is not null and ridership is not null group by 1, 2, 3),
r as (select *, row_number() over (partition by transit_date, station_complex_id order by hour_total desc, transit_hour) as rn,
             sum(hour_total) over (partition by transit_date, station_complex_id) as day_total
      from h)
select transit_date, station_complex_id, transit_hour as peak_hour, cast(hour_total as bigint) as peak_ridership,
       cast(day_total as bigint) as day_ridership,
       case when day_total = 0 then null else cast(hour_total as double) / day_total end as peak_share
from r where rn = 1
