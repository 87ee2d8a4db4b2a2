with reps as (select * exclude (rn) from (select *, row_number() over (partition by run_date, complex_id order by is_complex asc nulls first, number_of_stations_in_complex asc nulls first, stop_name asc nulls first, display_name asc nulls first, constituent_station_names asc nulls first, borough asc nulls first, cbd asc nulls first, daytime_routes asc nulls first, structure_type asc nulls first, latitude asc nulls first, longitude asc nulls first, ada asc nulls first, ada_notes asc nulls first, chunk asc nulls first) as rn from raw_stations) where rn = 1),
seq as (select run_date, lag(run_date) over (order by run_date) as prev_run from (select distinct run_date from reps)),
pairs as (select run_date, prev_run from seq where prev_run is not null),
n as (select p.run_date, p.prev_run, r.* exclude (run_date) from pairs p join reps r on r.run_date = p.run_date),
o as (select p.run_date, p.prev_run, r.* exclude (run_date) from pairs p join reps r on r.run_date = p.prev_run),
j as (select coalesce(n.run_date, o.run_date) as run_date, coalesce(n.prev_run, o.prev_run) as previous_run_date,
             coalesce(n.complex_id, o.complex_id) as complex_id,
             case when o.complex_id is null then 'added' when n.complex_id is null then 'removed' else 'changed' end as change,
             list_filter([case when n.display_name is distinct from o.display_name then 'display_name' end,
                          case when n.borough is distinct from o.borough then 'borough' end,
                          case when n.daytime_routes is distinct from o.daytime_routes then 'daytime_routes' end,
                          case when n.latitude is distinct from o.latitude then 'latitude' end,
                          case when n.longitude is distinct from o.longitude then 'longitude' end,
                          case when n.ada is distinct from o.ada then 'ada' end], lambda x: x is not null) as diffs
      from n full join o on n.run_date = o.run_date and n.complex_id = o.complex_id)
select run_date, previous_run_date, complex_id, change,
       case when change = 'changed' then diffs else cast([] as varchar[]) end as changed_columns
from j where change <> 'changed' or len(diffs) > 0
