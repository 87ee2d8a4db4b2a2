select *, cast(strptime(substr(date, 1, 7), '%Y-%m') as date) as event_month
from raw_daily_ridership
where date is not null and cast(cast(date as timestamp) as date) >= date '2024-06-01'
  and cast(cast(date as timestamp) as date) < date '2025-01-06'
