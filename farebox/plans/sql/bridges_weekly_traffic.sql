with b as (select plaza, cast(cast(collection_date as timestamp) as date) as collection_date,
         cast(day_of_week as bigint) as day_of_week, cast(holiday as bigint) as is_holiday,
         cast(total as bigint) as total_traffic, cast(class_1 as bigint) as passenger_vehicles,
         cast(class_2 as bigint) as class_2_vehicles, cast(class_3 as bigint) as class_3_vehicles
  from (select *, cast(strptime(substr(collection_date, 1, 7), '%Y-%m') as date) as event_month from raw_bridges_tunnels
    qualify run_date = max(run_date) over (partition by cast(strptime(substr(collection_date, 1, 7), '%Y-%m') as date))) where collection_date is not null)
select plaza, cast(date_trunc('week', collection_date) as date) as week_start,
       cast(sum(total_traffic) as bigint) as total_traffic, cast(sum(passenger_vehicles) as bigint) as passenger_vehicles,
       cast(count(*) as bigint) as days, cast(count(*) filter (where total_traffic is null) as bigint) as missing_totals
from b group by 1, 2
