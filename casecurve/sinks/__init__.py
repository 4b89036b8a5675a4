"""Output sinks: relational tables, partitioned Parquet tables and the run registry."""
