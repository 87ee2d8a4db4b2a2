select * from (select *, cast(strptime(substr(transit_timestamp, 1, 7), '%Y-%m') as date) as event_month from raw_bus_hourly
    qualify run_date = max(run_date) over (partition by cast(strptime(substr(transit_timestamp, 1, 7), '%Y-%m') as date)))
