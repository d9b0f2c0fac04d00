"""Column expressions for line formats, calendar arithmetic and numeric operations."""
