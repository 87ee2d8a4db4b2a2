select * from (select *, cast(strptime(substr(date, 1, 7), '%Y-%m') as date) as event_month from raw_daily_ridership
    qualify run_date = max(run_date) over (partition by cast(strptime(substr(date, 1, 7), '%Y-%m') as date)))
