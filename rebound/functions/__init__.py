"""Column expressions: exact arithmetic, calendar labels and mode labels."""
