select * from (select *, cast(strptime(substr(collection_date, 1, 7), '%Y-%m') as date) as event_month from raw_bridges_tunnels
    qualify run_date = max(run_date) over (partition by cast(strptime(substr(collection_date, 1, 7), '%Y-%m') as date)))
