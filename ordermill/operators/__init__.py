"""DataFrame operators not built into Spark, designed so that no group has to fit in a single task."""
