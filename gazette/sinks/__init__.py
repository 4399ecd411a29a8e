"""Writers for versioned tables and for the named files that the portal publishes."""
