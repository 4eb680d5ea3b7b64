"""Names of the city's four datasets, as referenced by the Gold layer and the reports."""

TRIPS = "taxi_trips"
ZONES = "taxi_zones"
WEATHER = "weather"
AIR_QUALITY = "air_quality"

FEEDS = (TRIPS, ZONES, WEATHER, AIR_QUALITY)
