SELECT line_id, batch_no, locationid AS location_id,
       nullif(nullif(nullif(nullif(
           trim(COLUMNS(['borough', 'zone', 'service_zone']), ' '), ''), 'NA'), 'N/A'), 'NULL')
FROM taxi_zones
