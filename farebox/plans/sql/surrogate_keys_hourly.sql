select transit_timestamp, station_complex_id, fare_class_category, payment_method, run_date, chunk,
       md5(coalesce(transit_timestamp, '') || '-' || coalesce(station_complex_id, '') || '-' ||
           coalesce(fare_class_category, '') || '-' || coalesce(payment_method, '')) as hourly_key
from raw_subway_hourly
