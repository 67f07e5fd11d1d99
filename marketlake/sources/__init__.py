"""Reading and writing: payload ingest, CSV files, the lake and stored tables."""
