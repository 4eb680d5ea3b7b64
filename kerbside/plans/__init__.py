"""Batch jobs that load and refresh the data lake, from raw files to data products."""
