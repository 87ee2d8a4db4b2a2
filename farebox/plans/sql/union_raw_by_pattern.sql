select 'raw_bus_hourly' as _source_relation, transit_timestamp, bus_route, payment_method,
       fare_class_category, ridership, transfers, run_date, chunk, landed_at,
       cast(null as varchar) as transit_mode, cast(null as varchar) as station_complex_id,
       cast(null as varchar) as station_complex, cast(null as varchar) as borough,
       cast(null as varchar) as latitude, cast(null as varchar) as longitude, cast(null as varchar) as georeference
from raw_bus_hourly
union all
select 'raw_subway_hourly', transit_timestamp, null, payment_method, fare_class_category, ridership, transfers,
       run_date, chunk, landed_at, transit_mode, station_complex_id, station_complex, borough, latitude, longitude,
       georeference
from raw_subway_hourly
