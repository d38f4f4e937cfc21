"""Readers for the raw feeds: landed tables, JSON, CSV and Parquet scans, and topic streams."""
