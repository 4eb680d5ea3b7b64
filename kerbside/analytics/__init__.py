"""Reports on trips, weather, air quality and pipeline health."""
