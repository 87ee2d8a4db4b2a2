with s as (select cast(transit_timestamp as timestamp) as transit_ts,
         cast(cast(transit_timestamp as timestamp) as date) as transit_date,
         cast(hour(cast(transit_timestamp as timestamp)) as bigint) as transit_hour,
         cast(dayofweek(cast(transit_timestamp as timestamp)) + 1 as bigint) as day_of_week,
         station_complex_id, station_complex as station_complex_name, borough,
         fare_class_category, payment_method,
         cast(round(cast(ridership as double)) as bigint) as ridership,
         cast(round(cast(transfers as double)) as bigint) as transfers,
         cast(latitude as double) as latitude, cast(longitude as double) as longitude
  from (select * from raw_subway_hourly
    qualify run_date = max(run_date) over (partition by cast(strptime(substr(transit_timestamp, 1, 7), '%Y-%m') as date))) where transit_timestamp is not null), p as (select transit_date, station_complex_id, station_complex_name, transit_hour,
       cast(sum(ridership) as bigint) as total_ridership, case when transit_hour between 7 and 9 then 'AM Peak' when transit_hour between 10 and 16 then 'Midday'
              when transit_hour between 17 and 19 then 'PM Peak' when transit_hour between 20 and 23 then 'Evening'
              else 'Overnight' end as time_period
from s group by transit_date, station_complex_id, station_complex_name, transit_hour), st as (select complex_id as station_complex_id, display_name as station_complex_name, borough,
         daytime_routes, cast(latitude as double) as latitude, cast(longitude as double) as longitude,
         coalesce(ada = '1', false) as is_ada_accessible
  from (select * from raw_stations where run_date = (select max(run_date) from raw_stations)))
select p.transit_date, p.station_complex_id, p.station_complex_name, p.transit_hour, p.time_period, p.total_ridership,
       st.borough, st.latitude, st.longitude
from p left join st on p.station_complex_id = st.station_complex_id
