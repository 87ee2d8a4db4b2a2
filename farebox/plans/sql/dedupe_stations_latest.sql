select * exclude (rn) from (
  select *, row_number() over (partition by complex_id order by run_date desc nulls last,
    is_complex asc nulls first, number_of_stations_in_complex asc nulls first, stop_name asc nulls first,
    display_name asc nulls first, constituent_station_names asc nulls first, borough asc nulls first,
    cbd asc nulls first, daytime_routes asc nulls first, structure_type asc nulls first,
    latitude asc nulls first, longitude asc nulls first, ada asc nulls first, ada_notes asc nulls first,
    chunk asc nulls first) as rn
  from raw_stations) where rn = 1
