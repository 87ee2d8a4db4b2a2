select nullif(complex_id, '') as stn_complex_id, nullif(is_complex, '') as stn_is_complex,
       nullif(number_of_stations_in_complex, '') as stn_number_of_stations_in_complex,
       nullif(stop_name, '') as stn_stop_name, nullif(display_name, '') as stn_display_name,
       nullif(constituent_station_names, '') as stn_constituent_station_names, nullif(borough, '') as stn_borough,
       nullif(cbd, '') as stn_cbd, nullif(daytime_routes, '') as stn_daytime_routes,
       nullif(structure_type, '') as stn_structure_type, nullif(latitude, '') as stn_latitude,
       nullif(longitude, '') as stn_longitude, nullif(ada, '') as stn_ada, nullif(run_date, '') as stn_run_date
from raw_stations
