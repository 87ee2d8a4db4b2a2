with recursive st as (select * from raw_stations where run_date = (select max(run_date) from raw_stations)),
e as (select distinct complex_id, line from (select complex_id, unnest(string_split(coalesce(daytime_routes, ''), ' ')) as line from st) where line <> ''),
adj as (select distinct a.complex_id as src, b.complex_id as dst from e a join e b using (line) where a.complex_id <> b.complex_id),
nodes as (select distinct complex_id from st),
hub as (select station_complex_id as h from raw_subway_hourly where station_complex_id is not null
        group by 1 order by count(*) desc, station_complex_id asc limit 1),
walk(node, hops) as (select complex_id, 0 from nodes where complex_id = (select h from hub)
                     union select adj.dst, w.hops + 1 from walk w join adj on adj.src = w.node
                     where w.hops < (select count(*) from nodes)),
best as (select node, min(hops) as hops from walk group by 1)
select n.complex_id, cast(b.hops as bigint) as hops from nodes n left join best b on b.node = n.complex_id
