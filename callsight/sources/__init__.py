"""Data sources and sinks: datasets, audio folders, catalog tables and shared storage."""
