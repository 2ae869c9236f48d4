"""Reports on canonical sales: shares, trends over time and approximate statistics."""
