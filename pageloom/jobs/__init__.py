"""Restartable batch jobs that combine sources, operators and sinks and persist their state."""
