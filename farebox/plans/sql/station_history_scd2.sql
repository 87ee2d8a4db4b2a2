with reps as (select * exclude (rn) from (select *, row_number() over (partition by run_date, complex_id order by is_complex asc nulls first, number_of_stations_in_complex asc nulls first, stop_name asc nulls first, display_name asc nulls first, constituent_station_names asc nulls first, borough asc nulls first, cbd asc nulls first, daytime_routes asc nulls first, structure_type asc nulls first, latitude asc nulls first, longitude asc nulls first, ada asc nulls first, ada_notes asc nulls first, chunk asc nulls first) as rn from raw_stations) where rn = 1),
seq as (select run_date, row_number() over (order by run_date) as k from (select distinct run_date from reps)),
r as (select reps.complex_id, reps.display_name, reps.borough, reps.daytime_routes, reps.latitude, reps.longitude, reps.ada,
             reps.run_date, seq.k from reps join seq using (run_date)),
s as (select *, case when lag(k) over w = k - 1
                      and lag(display_name) over w is not distinct from display_name
                      and lag(borough) over w is not distinct from borough
                      and lag(daytime_routes) over w is not distinct from daytime_routes
                      and lag(latitude) over w is not distinct from latitude
                      and lag(longitude) over w is not distinct from longitude
                      and lag(ada) over w is not distinct from ada then 0 else 1 end as start
      from r window w as (partition by complex_id order by k)),
v as (select *, sum(start) over (partition by complex_id order by k rows between unbounded preceding and current row) as version from s),
g as (select complex_id, version, min(run_date) as valid_from, max(k) as last_k, first(display_name) as display_name,
             first(borough) as borough, first(daytime_routes) as daytime_routes, first(latitude) as latitude,
             first(longitude) as longitude, first(ada) as ada
      from v group by complex_id, version)
select g.complex_id, g.display_name, g.borough, g.daytime_routes, g.latitude, g.longitude, g.ada, g.valid_from,
       seq.run_date as valid_to, seq.run_date is null as is_current
from g left join seq on seq.k = g.last_k + 1
