with feed as (
    select *, substr(transit_timestamp, 1, 7) as event_month from raw_subway_hourly
), newest as (
    select event_month, max(run_date) as run_date from feed group by event_month
), hours as (
    select cast(cast(transit_timestamp as timestamp) as date) as transit_date,
           cast(hour(cast(transit_timestamp as timestamp)) as bigint) as transit_hour, station_complex_id,
           cast(sum(round(cast(ridership as double))) as bigint) as ridership
    from feed semi join newest using (event_month, run_date)
    where transit_timestamp is not null and station_complex_id is not null group by all having sum(round(cast(ridership as double))) > 0
), placed as (
    select *, row_number() over (order by ridership desc, transit_date, transit_hour, station_complex_id) as place from hours
)
select *, cast(sum(ridership) over (order by place) as bigint) as running_ridership,
       cast(sum(ridership) over (order by place) as double) / (select sum(ridership) from placed) as running_share
from placed
