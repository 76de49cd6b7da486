"""Readers for landed data: parquet tables, ZIP archives, HTML pages, JSON and text payloads."""
