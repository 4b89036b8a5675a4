"""Batch jobs that load, validate, refresh and publish tables."""
