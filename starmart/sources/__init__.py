"""Data sources and sinks: Parquet stores, landing folders and databases."""
