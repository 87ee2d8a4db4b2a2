select trim(daytime_routes, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as daytime_routes
from raw_stations where trim(daytime_routes, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = ''
