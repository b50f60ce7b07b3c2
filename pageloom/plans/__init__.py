"""Predefined plans: each takes a SparkSession and a directory of the standard tables and returns a DataFrame."""
