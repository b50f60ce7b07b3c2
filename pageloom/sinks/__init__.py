"""Output sinks for CSV, JSON Lines, keyed Parquet and indexed database tables."""
