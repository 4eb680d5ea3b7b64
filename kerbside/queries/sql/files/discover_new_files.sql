SELECT file_path, dataset_name, size_bytes
FROM landed_data_files ANTI JOIN processed_files USING (dataset_name, file_path)
