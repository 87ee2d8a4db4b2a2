with a as (select transit_timestamp, station_complex_id, station_complex, fare_class_category, payment_method, ridership, transfers from raw_subway_hourly where run_date = '2025-01-02' and transit_timestamp like '2024-12%'),
b as (select transit_timestamp, station_complex_id, station_complex, fare_class_category, payment_method, ridership, transfers from raw_subway_hourly where run_date = '2025-01-06' and transit_timestamp like '2024-12%')
select 'a_minus_b' as which_diff, * from (select * from a except select * from b)
union all
select 'b_minus_a' as which_diff, * from (select * from b except select * from a)
