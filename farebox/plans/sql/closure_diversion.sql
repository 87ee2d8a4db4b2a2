with r as (select * from raw_subway_hourly union all by name select * from raw_subway_hourly_2023),
n as (select substr(transit_timestamp, 1, 7) as m, max(run_date) as run from r group by 1),
days as (
  select station_complex_id as id, cast(cast(transit_timestamp as timestamp) as date) as d, sum(round(cast(ridership as double))) as riders
  from r join n on substr(transit_timestamp, 1, 7) = m and run_date = run
  where station_complex_id is not null group by 1, 2),
edge as (select min(d) as first_day, max(d) as last_day from days),
open_days as (select id, d, lead(d) over (partition by id order by d) as next_open from days where riders > 0),
shut as (
  select id, d + 1 as closed_from, coalesce(next_open - 1, last_day) as closed_to
  from open_days, edge where coalesce(next_open - 1, last_day) - d >= 7),
st as (select * from raw_stations where run_date = (select max(run_date) from raw_stations)),
pos as (select complex_id, arg_min(lat, [lat, lon]) as lat, arg_min(lon, [lat, lon]) as lon
        from (select complex_id, cast(latitude as double) as lat, cast(longitude as double) as lon from st
              where latitude is not null and longitude is not null) group by 1),
near as (
  select a.complex_id as id, b.complex_id as neighbour_id,
         2 * 3961 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) as distance_mi
  from pos a join pos b on a.complex_id <> b.complex_id
  qualify row_number() over (partition by a.complex_id order by distance_mi, b.complex_id) <= 3),
measured as (
  select id, closed_from, closed_to, neighbour_id, distance_mi,
         coalesce((select sum(riders) from days x where x.id = neighbour_id and x.d between closed_from and closed_to), 0)
             / (closed_to - closed_from + 1) as during_daily,
         coalesce((select sum(riders) from days x where x.id = neighbour_id and x.d < closed_from
                   and x.d >= closed_from - cast(closed_to - closed_from + 1 as integer)), 0)
             / least(closed_to - closed_from + 1, closed_from - first_day) as before_daily
  from shut join near using (id), edge)
select id as station_complex_id, closed_from, closed_to, neighbour_id, distance_mi,
       during_daily, before_daily, during_daily / nullif(before_daily, 0) as change_ratio
from measured
