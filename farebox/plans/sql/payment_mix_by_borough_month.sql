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
g as (select cast(date_trunc('month', transit_date) as date) as month_start, borough,
             cast(coalesce(sum(ridership) filter (where lower(trim(payment_method)) = 'omny'), 0) as bigint) as omny_ridership,
             cast(coalesce(sum(ridership) filter (where lower(trim(payment_method)) = 'metrocard'), 0) as bigint) as metrocard_ridership,
             cast(coalesce(sum(ridership) filter (where payment_method is null or lower(trim(payment_method)) not in ('omny', 'metrocard')), 0) as bigint) as other_ridership
      from s group by 1, 2)
select *, case when omny_ridership + metrocard_ridership + other_ridership = 0 then null
               else cast(omny_ridership as double) / (omny_ridership + metrocard_ridership + other_ridership) end as omny_share
from g
