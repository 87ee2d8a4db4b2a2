with feed as (
  select cast(transit_timestamp as timestamp) as stamp, station_complex_id as id, station_complex as name
  from raw_subway_hourly where transit_timestamp is not null),
typed as (select cast(stamp as date) as day, count(*) as n from feed group by all),
hours as (select distinct date_trunc('hour', stamp) as hour, id, name from feed),
mart as (select cast(hour as date) as day, count(*) as n from hours left join raw_stations on id = complex_id group by all)
select mart.day as transit_date_a, typed.day as transit_date_b, cast(mart.n as bigint) as count_our_model,
       cast(typed.n as bigint) as count_comparison_model,
       cast(if(mart.n = typed.n, 1, greatest(mart.n - typed.n, 0)) as bigint) as row_count_delta
from mart join typed on mart.day = typed.day
