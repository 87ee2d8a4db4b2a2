with st as (select complex_id as station_complex_id, bool_or(coalesce(ada = '1', false)) as accessible
            from raw_stations where run_date = (select max(run_date) from raw_stations) group by 1),
s as (select cast(date_trunc('month', cast(cast(transit_timestamp as timestamp) as date)) as date) as month_start, borough,
             station_complex_id, cast(round(cast(ridership as double)) as bigint) as ridership
      from raw_subway_hourly where transit_timestamp is not null),
p as (select month_start, borough, station_complex_id, coalesce(sum(ridership), 0) as ridership from s group by 1, 2, 3),
j as (select p.*, coalesce(st.accessible, false) as acc from p left join st using (station_complex_id))
select month_start, borough, cast(sum(ridership) as bigint) as total_ridership,
       cast(sum(case when acc then ridership else 0 end) as bigint) as accessible_ridership,
       cast(count(*) filter (where acc) as bigint) as accessible_stations, cast(count(*) as bigint) as stations,
       case when sum(ridership) = 0 then null
            else cast(sum(case when acc then ridership else 0 end) as double) / sum(ridership) end as accessible_share
from j group by 1, 2
