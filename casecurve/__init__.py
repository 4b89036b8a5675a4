"""Epidemic case curves on Spark: from raw daily reports to published county metrics."""

__version__ = "0.1.0"
