"""Data quality checks for the raw table and the warehouse. Each returns the failing rows or a data profile."""
