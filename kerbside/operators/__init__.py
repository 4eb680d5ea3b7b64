"""Generic transformations driven by dataset specs, with no taxi- or weather-specific logic."""
