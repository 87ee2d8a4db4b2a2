select cast(d as date) as date_day, cast(year(d) as bigint) as year, cast(quarter(d) as bigint) as quarter,
       cast(month(d) as bigint) as month, strftime(d, '%B') as month_name, strftime(d, '%A') as day_name,
       dayofweek(d) in (0, 6) as is_weekend
from range(date '2020-01-01', date '2025-01-07', interval 1 day) t(d)
