with b as (select plaza, cast(cast(collection_date as timestamp) as date) as collection_date,
                  cast(day_of_week as bigint) as day_of_week, cast(total as bigint) as total_traffic
           from raw_bridges_tunnels
           where collection_date is not null and total is not null
           qualify run_date = max(run_date) over (partition by cast(strptime(substr(collection_date, 1, 7), '%Y-%m') as date))),
s as (select plaza, day_of_week, avg(total_traffic) as weekday_mean, stddev_samp(total_traffic) as weekday_stddev
      from b group by 1, 2),
z as (select b.plaza, b.collection_date, b.day_of_week, b.total_traffic, s.weekday_mean, s.weekday_stddev,
             case when s.weekday_stddev is null or s.weekday_stddev = 0 then null
                  else (b.total_traffic - s.weekday_mean) / s.weekday_stddev end as z_score
      from b join s using (plaza, day_of_week))
select * from z where abs(z_score) > 3
