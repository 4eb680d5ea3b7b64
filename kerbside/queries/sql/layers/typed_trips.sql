SELECT vendorid AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       try_cast(t.passenger_count AS INTEGER) AS passenger_count, trip_distance,
       ratecodeid AS ratecode_id,
       nullif(nullif(nullif(nullif(trim(store_and_fwd_flag, ' '), ''), 'NA'), 'N/A'), 'NULL')
           AS store_and_fwd_flag,
       pulocationid AS pu_location_id, dolocationid AS do_location_id,
       try_cast(t.payment_type AS INTEGER) AS payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, batch_no,
       t.passenger_count NOT BETWEEN -2147483648 AND 2147483647
           OR t.payment_type NOT BETWEEN -2147483648 AND 2147483647 AS overflows
FROM taxi_trips t
