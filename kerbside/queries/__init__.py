"""Predefined queries and pipeline scenarios over an archive of batches.

Every query takes a SparkSession and the archive folder, and returns a DataFrame. Queries are thin
wrappers that run the library's jobs on the archive and select the result. Those that need storage
use their own scratch lake, so they never touch a production lake.
"""
