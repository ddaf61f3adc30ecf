"""Warehouse models, reports, lookups, history and quality jobs."""
