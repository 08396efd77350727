"""DataFrame transformations for stops, stations, lines and feeds."""
