SELECT * EXCLUDE batch_no FROM silver_trips WHERE batch_no > 3
