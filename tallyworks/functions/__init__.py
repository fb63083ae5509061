"""Column expressions that use only built-in Spark functions. Invalid input returns null instead of raising."""
