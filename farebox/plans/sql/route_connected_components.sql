with recursive st as (select * from raw_stations where run_date = (select max(run_date) from raw_stations)),
e as (select distinct complex_id, line from (select complex_id, unnest(string_split(coalesce(daytime_routes, ''), ' ')) as line from st) where line <> ''),
adj as (select distinct a.complex_id as src, b.complex_id as dst from e a join e b using (line)),
nodes as (select distinct complex_id from st),
reach(src, dst) as (select complex_id, complex_id from nodes
                    union select r.src, adj.dst from reach r join adj on adj.src = r.dst)
select src as complex_id, min(dst) as component, cast(count(distinct dst) as bigint) as size
from reach group by src
