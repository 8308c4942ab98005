"""Jobs that load, export and maintain stored tables."""
