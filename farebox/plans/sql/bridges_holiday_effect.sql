with b as (select plaza, cast(cast(collection_date as timestamp) as date) as collection_date,
         cast(day_of_week as bigint) as day_of_week, cast(holiday as bigint) as is_holiday,
         cast(total as bigint) as total_traffic, cast(class_1 as bigint) as passenger_vehicles,
         cast(class_2 as bigint) as class_2_vehicles, cast(class_3 as bigint) as class_3_vehicles
  from (select *, cast(strptime(substr(collection_date, 1, 7), '%Y-%m') as date) as event_month from raw_bridges_tunnels
    qualify run_date = max(run_date) over (partition by cast(strptime(substr(collection_date, 1, 7), '%Y-%m') as date))) where collection_date is not null),
g as (select plaza,
             cast(count(total_traffic) filter (where is_holiday = 1) as bigint) as holiday_days,
             avg(total_traffic) filter (where is_holiday = 1) as holiday_avg,
             cast(count(total_traffic) filter (where is_holiday = 0 and day_of_week between 2 and 6) as bigint) as weekday_days,
             avg(total_traffic) filter (where is_holiday = 0 and day_of_week between 2 and 6) as weekday_avg
      from b group by 1)
select *, case when weekday_avg = 0 then null else holiday_avg / weekday_avg end as holiday_ratio from g
