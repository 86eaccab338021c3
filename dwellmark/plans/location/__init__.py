"""Jobs that geocode sales and derive proximity features."""
