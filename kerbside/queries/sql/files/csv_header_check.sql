WITH headers AS (SELECT DISTINCT file_id, text AS header FROM upload_fields WHERE line_no = 1),
faults AS (
    SELECT file_id,
           (SELECT coalesce(string_agg(header, ',' ORDER BY header), '') FROM declared_headers
            WHERE header <> 'aqi'
              AND header NOT IN (SELECT header FROM headers WHERE file_id = f.file_id)) AS missing_columns,
           (SELECT coalesce(string_agg(header, ',' ORDER BY header), '') FROM headers
            WHERE file_id = f.file_id
              AND header NOT IN (SELECT header FROM declared_headers)) AS unsupported_columns,
           file_id IN (SELECT file_id FROM headers WHERE header = 'aqi') AS has_aqi
    FROM air_csv_files f
)
SELECT *, missing_columns = '' AND unsupported_columns = '' AS accepted FROM faults
