"""Specs that configure the jobs, including the defaults for the city's four feeds."""
