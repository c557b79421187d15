"""Readers and writers for Parquet tables, text and JSON exports, JDBC and the provider API."""
