"""Data sources and sinks: Parquet tables, the CSV folder and relational databases."""
