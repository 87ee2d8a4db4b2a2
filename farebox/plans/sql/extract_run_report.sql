with st as (
with lg as (select *, cast(month_start as date) as m from extract_log),
pairs as (select run_id, dataset, first(run_date) as run_date, min(m) as first_m from lg group by 1, 2),
expected as (
  select run_id, dataset, run_date, cast(null as date) as month_start from pairs where first_m is null
  union all
  select run_id, dataset, run_date, cast(unnest(generate_series(first_m,
         cast(date_trunc('month', cast(run_date as date) - interval 1 day) as date), interval 1 month)) as date)
  from pairs where first_m is not null),
newest as (select run_id, dataset, m, page_offset, records from lg where status = 'landed'
           qualify row_number() over (partition by run_id, dataset, m, page_offset order by log_id desc) = 1),
pages as (select run_id, dataset, m, count(*) as landed_pages, sum(records) as landed_records from newest group by 1, 2, 3),
seen as (select run_id, dataset, m, bool_or(status = 'done') as done from lg group by 1, 2, 3)
select e.run_id, e.dataset, e.run_date, e.month_start,
       cast(coalesce(p.landed_pages, 0) as bigint) as landed_pages,
       cast(coalesce(p.landed_records, 0) as bigint) as landed_records,
       case when s.done then 'complete' when s.done is not null then 'interrupted' else 'missing' end as state
from expected e
left join pages p on p.run_id = e.run_id and p.dataset = e.dataset and p.m is not distinct from e.month_start
left join seen s on s.run_id = e.run_id and s.dataset = e.dataset and s.m is not distinct from e.month_start
),
fin as (select run_id, bool_and(state = 'complete') as finished from st group by 1)
select l.run_id, first(l.dataset) as dataset, first(l.run_date) as run_date,
       cast(count(distinct l.month_start) as bigint) as months,
       cast(count(*) filter (where l.status = 'landed') as bigint) as pages_landed,
       cast(coalesce(sum(l.records) filter (where l.status = 'landed'), 0) as bigint) as records,
       cast(count(*) filter (where l.status = 'retry') as bigint) as retries,
       cast(count(*) filter (where l.status = 'failed') as bigint) as failures,
       min(l.started_at) as started_at, max(l.finished_at) as finished_at,
       coalesce(first(f.finished), false) as finished
from extract_log l left join fin f on f.run_id = l.run_id
group by l.run_id
