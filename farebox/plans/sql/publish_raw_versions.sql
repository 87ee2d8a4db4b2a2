with feed as (
    select *, try_cast(substr(transit_timestamp, 1, 7) || '-01' as date) as event_month
    from (select * from raw_subway_hourly_2023 union all by name select * from raw_subway_hourly)
), runs as (
    select run_date, row_number() over (order by run_date) as version from (select distinct run_date from feed)
), landed as (
    select run_date, event_month, count(*) as records, cast(sum(round(cast(ridership as double))) as bigint) as ridership
    from feed group by all
), sources as (
    select version, r.run_date as published_run, event_month, max(l.run_date) as source_run
    from runs r join landed l on l.run_date <= r.run_date group by all
)
select s.version, s.event_month, s.published_run, s.source_run, l.records, l.ridership
from sources s join landed l on l.run_date = s.source_run and l.event_month is not distinct from s.event_month
