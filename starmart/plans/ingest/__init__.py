"""CSV ingestion into the raw table: validation, loading, layout repair and database transfer."""
