with names as (
  select station_complex_id as id, station_complex as name, 'feed' as source from raw_subway_hourly
  union all select station_complex_id, station_complex, 'feed' from raw_subway_hourly_2023
  union all select complex_id, display_name, 'snapshot' from raw_stations where run_date = (select max(run_date) from raw_stations)),
clean as (
  select *, nullif(trim(regexp_replace(regexp_replace(nfc_normalize(name), '[ \t\r\n]*-[ \t\r\n]*', '-', 'g'), '[ \t\r\n]+', ' ', 'g')), '') as form
  from names where id is not null),
ranked as (
  select id, form, source, row_number() over (partition by id order by source desc, count(*) desc, form) as place
  from clean where form is not null group by id, form, source)
select c.id as station_complex_id, any_value(r.form) as station_name, any_value(r.source) as source,
       cast(count(distinct c.name) filter (where c.form is not null) as bigint) as spellings
from clean c left join ranked r on r.id = c.id and r.place = 1 group by c.id
