"""Sinks that publish output only after it has been fully written."""
