"""Data quality checks for input that a run would silently drop, alter or double-count."""
