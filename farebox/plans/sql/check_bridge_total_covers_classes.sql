with b as (select plaza, cast(cast(collection_date as timestamp) as date) as collection_date,
         cast(day_of_week as bigint) as day_of_week, cast(holiday as bigint) as is_holiday,
         cast(total as bigint) as total_traffic, cast(class_1 as bigint) as passenger_vehicles,
         cast(class_2 as bigint) as class_2_vehicles, cast(class_3 as bigint) as class_3_vehicles
  from raw_bridges_tunnels where collection_date is not null)
select * from b where not (total_traffic >= passenger_vehicles + class_2_vehicles + class_3_vehicles)
