"""Hourly pickup demand forecasting per zone with Spark ML."""
