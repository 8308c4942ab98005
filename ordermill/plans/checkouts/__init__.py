"""Reports on web checkouts and saved quotes."""
