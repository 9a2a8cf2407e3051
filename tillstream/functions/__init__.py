"""Column expressions composed from Spark built-in functions. Invalid input returns null instead of raising."""
