with l as (select run_id, dataset, month_start, page_offset,
    lag(page_offset) over (partition by run_id, dataset, month_start order by page_offset) as previous_page_offset
  from extract_log)
select * from l where previous_page_offset is not null and page_offset is distinct from previous_page_offset + 50000
