"""Readers: Parquet tables by name, header CSV and delimited text, whole files and numbered lines, HTTP JSON."""
