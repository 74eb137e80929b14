"""Readers and writers for Parquet tables, CSV files, relational databases and the warehouse."""
