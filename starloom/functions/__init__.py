"""Column expressions. Each takes column names and uses Spark's built-in functions only."""
