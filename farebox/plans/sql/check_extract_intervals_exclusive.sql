with w as (
  select run_id as partition_by_col, started_at as lower_bound, finished_at as upper_bound,
         lead(started_at) over (partition by run_id order by started_at asc nulls first, finished_at asc nulls first) as next_lower_bound,
         row_number() over (partition by run_id order by started_at desc nulls last, finished_at desc nulls last) = 1 as is_last_record
  from extract_log),
f as (select *, coalesce(lower_bound < upper_bound, false) as lower_bound_less_than_upper_bound,
             coalesce(upper_bound <= next_lower_bound, is_last_record) as upper_bound_less_than_or_equal_to_next_lower_bound
      from w)
select * from f where not lower_bound_less_than_upper_bound or not upper_bound_less_than_or_equal_to_next_lower_bound
