with r as (select *, case
    when transit_timestamp is null then 'missing_timestamp'
    when not regexp_full_match(transit_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
         or try_strptime(transit_timestamp, '%Y-%m-%dT%H:%M:%S.%g') is null then 'bad_timestamp'
    when station_complex_id is null then 'missing_station'
    when (ridership is not null and not regexp_full_match(ridership, '[+-]?(\d+(\.\d*)?|\.\d+)'))
      or (transfers is not null and not regexp_full_match(transfers, '[+-]?(\d+(\.\d*)?|\.\d+)')) then 'bad_count'
    when cast(ridership as double) < 0 or cast(transfers as double) < 0 then 'negative_count'
  end as reason from raw_subway_hourly)
select * from r where reason is not null
