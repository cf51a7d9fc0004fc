"""Readers for landed inputs: parquet tables, landed pages, marketplace ad reports."""
