with u as (select request_url as u,
    replace(replace(replace(request_url, 'android-app://', ''), 'http://', ''), 'https://', '') as h,
    replace(replace(request_url, 'http://', ''), 'https://', '') as p from api_pages)
select split_part(split_part(h, '/', 1), '?', 1) as host,
       case when position('/' in p) > 0 then split_part(substr(p, position('/' in p) + 1), '?', 1)
            when position('?' in p) > 0 then '' else p end as path,
       case when position('$limit=' in u) > 0 then nullif(split_part(substr(u, position('$limit=' in u) + 7), '&', 1), '') end as limit_param,
       case when position('$offset=' in u) > 0 then nullif(split_part(substr(u, position('$offset=' in u) + 8), '&', 1), '') end as offset_param,
       cast(count(*) as bigint) as requests
from u group by 1, 2, 3, 4
