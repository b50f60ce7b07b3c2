"""Data sources: stored tables, the live web service, recorded responses and legacy export files."""
