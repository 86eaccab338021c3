"""Jobs that derive model features and assemble them into the feature table."""
