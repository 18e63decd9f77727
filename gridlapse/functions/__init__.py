"""Column expressions for codes, numbers and times, using only built-in Spark functions."""
