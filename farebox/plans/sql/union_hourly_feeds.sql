select 'raw_subway_hourly' as _source_relation, transit_timestamp, transit_mode, station_complex_id,
       station_complex, borough, payment_method, fare_class_category, ridership, transfers, latitude, longitude,
       georeference, run_date, chunk, landed_at, cast(null as varchar) as bus_route
from raw_subway_hourly
union all
select 'raw_bus_hourly', transit_timestamp, null, null, null, null, payment_method, fare_class_category, ridership,
       transfers, null, null, null, run_date, chunk, landed_at, bus_route
from raw_bus_hourly
