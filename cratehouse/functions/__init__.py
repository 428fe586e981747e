"""Column expressions: column-to-column functions that do not trigger Spark jobs."""
