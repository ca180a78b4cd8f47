"""Column expressions for trading period times, tolerant parsing, headers and statistics."""
