"""Column expressions and row-wise transformations. All run in the JVM and require no shuffle."""
