WITH places AS (
    SELECT file_id, column_name, min(place) AS place
    FROM upload_fields JOIN declared_headers ON text = header
    WHERE line_no = 1
    GROUP BY ALL
), cells AS (
    SELECT file_id, line_no, column_name, nullif(text, '') AS text
    FROM upload_fields LEFT JOIN places USING (file_id, place)
    WHERE line_no > 1
)
SELECT * FROM cells PIVOT (max(text) FOR column_name IN (
    state_code, county_code, site_num, parameter_code, poc, latitude, longitude, datum,
    parameter_name, date_local, time_local, date_gmt, time_gmt, sample_measurement,
    units_of_measure, mdl, uncertainty, qualifier, method_type, method_code, method_name,
    state_name, county_name, date_of_last_change, aqi))
