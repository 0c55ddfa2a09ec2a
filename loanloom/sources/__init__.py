"""Readers and writers for source CSV files, Parquet tables, the warehouse and scratch storage."""
