select complex_id as station_complex_id, display_name as station_complex_name, borough,
         daytime_routes, cast(latitude as double) as latitude, cast(longitude as double) as longitude,
         coalesce(ada = '1', false) as is_ada_accessible
  from raw_stations
