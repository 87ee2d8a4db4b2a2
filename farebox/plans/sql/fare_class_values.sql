select value, n, cast(row_number() over (order by n desc, value asc nulls first) as bigint) as rank
from (select fare_class_category as value, cast(count(*) as bigint) as n from raw_subway_hourly group by 1)
