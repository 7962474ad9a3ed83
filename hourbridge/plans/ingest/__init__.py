"""Raw feed ingestion jobs: fetching, type conversion, quality checks and history."""
