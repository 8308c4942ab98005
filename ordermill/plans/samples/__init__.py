"""Sales leads from door and colour sample orders."""
