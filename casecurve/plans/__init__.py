"""Read-only analyses.

Each module defines transformations (DataFrames in, DataFrame out) followed by queries, which take
``(spark, location)`` and apply the transformations to the tables at that location.
"""
