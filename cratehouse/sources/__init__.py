"""Readers and writers for input tables, CSV, JSON Lines, stored Parquet tables and web services."""
