"""Column expressions: they take columns, return columns and run inside the JVM."""
