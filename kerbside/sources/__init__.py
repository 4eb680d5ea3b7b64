"""Raw data sources: files in a landing area and uploaded CSV text."""
