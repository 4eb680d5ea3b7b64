-- Doubles are spelled with an exponent from ten million on and below a thousandth.
WITH spelled AS (
    SELECT *, [
        CASE WHEN x = 0 THEN '0.0'
             WHEN abs(x) >= 0.001 AND abs(x) < 10000000 THEN x::VARCHAR
             ELSE if(x < 0, '-', '')
                  || regexp_replace(regexp_replace(
                         trim(replace(split_part(abs(x)::VARCHAR, 'e', 1), '.', ''), '0'),
                         '^(\d)', '\1.'), '\.$', '.0')
                  || 'E' || split_part(printf('%.14e', x), 'e', 2)::INTEGER
        END
        FOR x IN [trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                  improvement_surcharge, total_amount, congestion_surcharge, airport_fee]
    ] AS doubles
    FROM typed_trips
)
SELECT sha256(array_to_string([
           coalesce(part, '<NULL>')
           FOR part IN [vendor_id::VARCHAR, tpep_pickup_datetime::VARCHAR,
                        tpep_dropoff_datetime::VARCHAR, passenger_count::VARCHAR, doubles[1],
                        ratecode_id::VARCHAR, store_and_fwd_flag, pu_location_id::VARCHAR,
                        do_location_id::VARCHAR, payment_type::VARCHAR] || doubles[2:]
       ], '||')) AS record_id,
       * EXCLUDE doubles
FROM spelled
