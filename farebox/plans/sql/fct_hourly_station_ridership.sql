with bands(first_hour, last_hour, time_period) as (
    values (0, 6, 'Overnight'), (7, 9, 'AM Peak'), (10, 16, 'Midday'), (17, 19, 'PM Peak'), (20, 23, 'Evening')
), stamped as (
    select *, cast(transit_timestamp as timestamp) as ts from raw_subway_hourly where transit_timestamp is not null
), riders as (
    select date_trunc('hour', ts) as served, station_complex_id as id, station_complex as name,
           cast(sum(round(cast(ridership as double))) as bigint) as total
    from stamped group by all
)
select cast(served as date) as transit_date, id as station_complex_id, name as station_complex_name,
       hour(served) as transit_hour, time_period, total as total_ridership,
       listed.borough, cast(listed.latitude as double) as latitude, cast(listed.longitude as double) as longitude
from riders join bands on hour(served) between first_hour and last_hour
left join raw_stations listed on listed.complex_id = id
