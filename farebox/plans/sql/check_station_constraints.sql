with st as (select * from (select * from raw_stations where run_date = (select max(run_date) from raw_stations)))
select 'not_null' as test, 'complex_id' as column_name, cast(null as varchar) as value, cast(count(*) as bigint) as n
from st where complex_id is null having count(*) > 0
union all
select 'unique', 'complex_id', complex_id, cast(count(*) as bigint) from st where complex_id is not null group by complex_id having count(*) > 1
union all
select 'accepted_values', 'borough', borough, cast(count(*) as bigint) from st
where borough is not null and borough not in ('M', 'Bk', 'Q', 'Bx', 'SI') group by borough
