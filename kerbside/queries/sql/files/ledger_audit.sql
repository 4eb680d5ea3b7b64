SELECT dataset_name, file_path,
       CASE WHEN count(processed_at) = 0 THEN 'new'
            WHEN count(modified_at) = 0 THEN 'missing'
            WHEN max(modified_at) > max(processed_at) THEN 'rewritten'
            ELSE 'loaded' END AS file_state,
       count(processed_at) AS entries,
       max(processed_at) AS last_processed_at
FROM (FROM landed_data_files UNION ALL BY NAME FROM processed_files)
GROUP BY dataset_name, file_path
