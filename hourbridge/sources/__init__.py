"""Data sources and sinks: Parquet folders, relational databases and the tracker API."""
