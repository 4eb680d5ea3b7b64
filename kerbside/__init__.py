"""Kerbside: a PySpark medallion data lake for a city's taxi, weather and air quality data."""
