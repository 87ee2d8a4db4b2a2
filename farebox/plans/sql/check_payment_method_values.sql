select distinct payment_method as value_field from raw_subway_hourly
where payment_method in ('OMNY', 'METROCARD', 'MetroCard', 'Omny', '')
