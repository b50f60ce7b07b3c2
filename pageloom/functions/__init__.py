"""Column expressions for JSON, CSV, dates and URLs."""
