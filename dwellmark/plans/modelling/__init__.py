"""Jobs that train, validate, explain and apply price models."""
