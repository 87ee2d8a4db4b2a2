with p as (select * from api_pages where dataset = 'bus_hourly' and http_status = 200 and body is not null
           qualify row_number() over (partition by run_date, request_url order by fetched_at desc, page_id desc) = 1),
ok as (select * from p where json_valid(body) and json_type(body) = 'ARRAY'),
e as (select run_date, page_id, unnest(cast(json_extract(body, '$[*]') as json[])) as r from ok)
select run_date, page_id, cast(strptime(substr(r->>'transit_timestamp', 1, 7), '%Y-%m') as date) as event_month
     , r->>'transit_timestamp' as transit_timestamp
     , r->>'bus_route' as bus_route
     , r->>'payment_method' as payment_method
     , r->>'fare_class_category' as fare_class_category
     , r->>'ridership' as ridership
     , r->>'transfers' as transfers
from e
