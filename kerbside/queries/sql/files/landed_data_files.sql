SELECT * FROM landing_files
WHERE file_path LIKE CASE lower(dataset_format) WHEN 'csv' THEN '%.csv' ELSE '%.parquet' END
