select r.station_complex_id as id, cast(null as varchar) as right_id
from raw_subway_hourly r
where r.transit_mode = 'subway' and r.station_complex_id is not null
  and r.station_complex_id not in (select complex_id from (select * from raw_stations where run_date = (select max(run_date) from raw_stations)) where complex_id is not null)
