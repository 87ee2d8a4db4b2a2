with st as (select * from raw_stations where run_date = (select max(run_date) from raw_stations)),
pos as (select complex_id, arg_min(lat, [lat, lon]) as lat, arg_min(lon, [lat, lon]) as lon
        from (select complex_id, cast(latitude as double) as lat, cast(longitude as double) as lon from st
              where latitude is not null and longitude is not null) group by 1),
pairs as (select a.complex_id as complex_id_a, b.complex_id as complex_id_b,
                 2 * 3961 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
                     + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) as distance_mi
          from pos a join pos b on a.complex_id < b.complex_id),
both_ways as (select complex_id_a as complex_id, complex_id_b as other, distance_mi from pairs
              union all select complex_id_b, complex_id_a, distance_mi from pairs)
select complex_id, other as nearest_id, distance_mi from both_ways
qualify row_number() over (partition by complex_id order by distance_mi, other) = 1
