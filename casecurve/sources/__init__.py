"""Input sources: Parquet folders, catalog tables and delivered CSV text."""
