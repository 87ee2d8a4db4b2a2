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
st as (select distinct station_complex_id from s where station_complex_id is not null),
dd as (select cast(d as date) as transit_date from range((select min(transit_date) from s),
        (select max(transit_date) from s) + interval 1 day, interval 1 day) t(d)),
hh as (select cast(h as bigint) as transit_hour from range(24) t(h)),
rec as (select station_complex_id, transit_date, transit_hour, sum(ridership) as r, count(*) as n
        from s where station_complex_id is not null group by 1, 2, 3)
select st.station_complex_id, dd.transit_date, hh.transit_hour, cast(coalesce(rec.r, 0) as bigint) as ridership,
       rec.n is not null as has_data
from st cross join dd cross join hh
left join rec on rec.station_complex_id = st.station_complex_id and rec.transit_date = dd.transit_date
             and rec.transit_hour = hh.transit_hour
