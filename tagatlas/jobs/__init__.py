"""Batch jobs that keep tables and exports up to date."""
