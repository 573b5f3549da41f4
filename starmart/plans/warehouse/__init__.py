"""Jobs that load the star schema from the raw table and maintain both."""
