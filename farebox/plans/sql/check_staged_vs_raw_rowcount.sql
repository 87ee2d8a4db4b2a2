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
a as (select station_complex_id, count(*) as n from raw_subway_hourly group by 1),
b as (select station_complex_id, count(*) as n from s group by 1)
select a.station_complex_id as station_complex_id_a, b.station_complex_id as station_complex_id_b,
       cast(a.n as bigint) as count_a, cast(b.n as bigint) as count_b, cast(abs(a.n - b.n) as bigint) as diff_count
from a full join b on a.station_complex_id = b.station_complex_id
