"""Readers and writers for Parquet tables, CSV files and the three national feeds."""
