"""Column expressions that implement business rules. All of them run natively in the JVM."""
