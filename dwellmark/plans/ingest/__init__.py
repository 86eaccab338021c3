"""Jobs that ingest raw downloads and delivered files into tables, and export tables."""
