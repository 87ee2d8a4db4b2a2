with r as (select *, cast(strptime(substr(transit_timestamp, 1, 7), '%Y-%m') as date) as event_month,
                  cast(round(cast(ridership as double)) as bigint) as rr
           from raw_subway_hourly where transit_timestamp is not null),
runs as (select event_month, run_date, row_number() over (partition by event_month order by run_date desc) as k
         from (select distinct event_month, run_date from r)),
pairs as (select event_month, max(run_date) filter (where k = 1) as new_run, max(run_date) filter (where k = 2) as old_run
          from runs group by 1 having max(run_date) filter (where k = 2) is not null),
t as (select r.*, p.new_run, p.old_run from r join pairs p using (event_month)
      where r.run_date = p.new_run or r.run_date = p.old_run),
g as (select transit_timestamp, station_complex_id, fare_class_category, payment_method, old_run, new_run,
             bool_or(run_date = new_run) as in_new, bool_or(run_date = old_run) as in_old,
             cast(sum(rr) filter (where run_date = old_run) as bigint) as old_ridership,
             cast(sum(rr) filter (where run_date = new_run) as bigint) as new_ridership
      from t group by 1, 2, 3, 4, 5, 6)
select transit_timestamp, station_complex_id, fare_class_category, payment_method, old_run, new_run,
       old_ridership, new_ridership,
       case when in_new and not in_old then 'added' when in_old and not in_new then 'removed' else 'changed' end as status
from g
where not (in_new and in_old) or old_ridership is distinct from new_ridership
