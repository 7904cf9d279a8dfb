"""Readers and writers for source extracts, relational databases and Parquet tables."""
