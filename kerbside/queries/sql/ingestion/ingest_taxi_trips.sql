SELECT * EXCLUDE batch_no FROM silver_trips
