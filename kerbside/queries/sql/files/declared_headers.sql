-- The header names of the air quality files, and the columns that they fill.
SELECT header, replace(lower(header), ' ', '_') AS column_name
FROM unnest(['State Code', 'County Code', 'Site Num', 'Parameter Code', 'POC', 'Latitude',
             'Longitude', 'Datum', 'Parameter Name', 'Date Local', 'Time Local', 'Date GMT',
             'Time GMT', 'Sample Measurement', 'Units of Measure', 'MDL', 'Uncertainty', 'Qualifier',
             'Method Type', 'Method Code', 'Method Name', 'State Name', 'County Name',
             'Date of Last Change', 'aqi']) AS names(header)
