"""Column expressions for numbers, keys, dates, CSV text and store values."""
