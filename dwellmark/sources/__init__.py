"""Readers and writers for input tables, delivered files, statistics feeds and restartable outputs."""
