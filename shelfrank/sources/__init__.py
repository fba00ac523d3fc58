"""Data sources and sinks: feeds, CSV files, stored tables and serving databases."""
