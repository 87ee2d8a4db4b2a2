select * from (select * from raw_stations where run_date = (select max(run_date) from raw_stations))
