"""Reports on the star schema. They aggregate first, so sorts and window functions run on the reduced data."""
