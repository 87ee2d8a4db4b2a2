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
m as (select cast(date_trunc('month', transit_date) as date) as month_start, station_complex_id,
             cast(sum(ridership) as bigint) as monthly_ridership
      from s where station_complex_id is not null group by 1, 2 having sum(ridership) is not null),
r as (select *, cast(rank() over (partition by month_start order by monthly_ridership desc) as bigint) as rank from m)
select * from r where rank <= 10
