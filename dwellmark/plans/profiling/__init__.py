"""Jobs that profile the raw sales data: completeness, distributions and drift."""
